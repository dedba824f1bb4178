-- The explorer's channel list: the dashboard table without the category.
WITH base AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(published_at) AS age_us
    FROM channel_stats
)
SELECT channel_id, channel_title, channel_description, published_at, country,
       total_views, subscriber_count, video_count, processed_at, created_at,
       CASE WHEN video_count > 0
            THEN ((2 * total_views::HUGEINT * 100 + video_count) // (2 * video_count))::DOUBLE / 100
            ELSE 0 END AS avg_views_per_video,
       CASE WHEN subscriber_count > 0
            THEN ((2 * total_views::HUGEINT * 10000 + subscriber_count) // (2 * subscriber_count))::DOUBLE / 10000
            ELSE 0 END AS views_per_subscriber,
       CASE WHEN total_views > 0
            THEN ((2 * subscriber_count::HUGEINT * 100 * 1000000 + total_views) // (2 * total_views::HUGEINT))::DOUBLE / 1000000
            ELSE 0 END AS engagement_ratio,
       CASE WHEN subscriber_count >= 1000000 THEN 'Mega (1M+)'
            WHEN subscriber_count >= 100000 THEN 'Large (100K–1M)'
            WHEN subscriber_count >= 10000 THEN 'Mid (10K–100K)'
            WHEN subscriber_count >= 1000 THEN 'Small (1K–10K)'
            ELSE 'Micro (<1K)' END AS size_tier,
       CAST(CASE WHEN age_us >= 0 THEN age_us // 86400000000
                 ELSE -((-age_us) // 86400000000) END AS INTEGER) AS channel_age_days
FROM base
