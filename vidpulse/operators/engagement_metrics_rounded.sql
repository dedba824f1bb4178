-- Exact ratios rounded half up to 2, 4 and 6 decimals, in integer arithmetic.
SELECT channel_id,
       CASE WHEN video_count > 0
            THEN ((2 * total_views::HUGEINT * 100 + video_count) // (2 * video_count))::DOUBLE / 100
            ELSE 0 END AS avg_views_per_video,
       CASE WHEN subscriber_count > 0
            THEN ((2 * total_views::HUGEINT * 10000 + subscriber_count) // (2 * subscriber_count))::DOUBLE / 10000
            ELSE 0 END AS views_per_subscriber,
       CASE WHEN total_views > 0
            THEN ((2 * subscriber_count::HUGEINT * 100 * 1000000 + total_views) // (2 * total_views::HUGEINT))::DOUBLE / 1000000
            ELSE 0 END AS engagement_ratio
FROM channel_stats
