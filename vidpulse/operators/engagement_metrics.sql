-- Unrounded engagement ratios; 0 for a missing or non-positive divisor.
SELECT channel_id,
       CASE WHEN video_count > 0 THEN total_views::DOUBLE / video_count ELSE 0 END AS avg_views_per_video,
       CASE WHEN subscriber_count > 0 THEN total_views::DOUBLE / subscriber_count ELSE 0 END AS views_per_subscriber,
       CASE WHEN total_views > 0 THEN subscriber_count::DOUBLE / total_views * 100 ELSE 0 END AS engagement_ratio
FROM channel_stats
