-- Every channel with unrounded ratios and a size tier.
SELECT *,
       CASE WHEN video_count > 0 THEN total_views::DOUBLE / video_count ELSE 0 END AS avg_views_per_video,
       CASE WHEN subscriber_count > 0 THEN total_views::DOUBLE / subscriber_count ELSE 0 END AS views_per_subscriber,
       CASE WHEN total_views > 0 THEN subscriber_count::DOUBLE / total_views * 100 ELSE 0 END AS engagement_ratio,
       CASE WHEN subscriber_count >= 1000000 THEN 'Mega (1M+)'
            WHEN subscriber_count >= 100000 THEN 'Large (100K–1M)'
            WHEN subscriber_count >= 10000 THEN 'Mid (10K–100K)'
            WHEN subscriber_count >= 1000 THEN 'Small (1K–10K)'
            ELSE 'Micro (<1K)' END AS size_tier
FROM channel_stats
