-- The channel dashboard table: exact ratios rounded half up, size tier,
-- whole days since publication at 2025-12-01 UTC and the most frequent
-- video category (ties to the smallest text).
WITH cat_counts AS (
    SELECT channel_id, category_id, count(*) AS n
    FROM videos WHERE category_id IS NOT NULL
    GROUP BY channel_id, category_id
), dominant AS (
    SELECT channel_id, category_id AS tier_category FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, category_id) AS rn
        FROM cat_counts) WHERE rn = 1
), base AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(published_at) AS age_us
    FROM channel_stats
)
SELECT b.channel_id, b.channel_title, b.channel_description, b.published_at, b.country,
       b.total_views, b.subscriber_count, b.video_count, b.processed_at, b.created_at,
       CASE WHEN b.video_count > 0
            THEN ((2 * b.total_views::HUGEINT * 100 + b.video_count) // (2 * b.video_count))::DOUBLE / 100
            ELSE 0 END AS avg_views_per_video,
       CASE WHEN b.subscriber_count > 0
            THEN ((2 * b.total_views::HUGEINT * 10000 + b.subscriber_count) // (2 * b.subscriber_count))::DOUBLE / 10000
            ELSE 0 END AS views_per_subscriber,
       CASE WHEN b.total_views > 0
            THEN ((2 * b.subscriber_count::HUGEINT * 100 * 1000000 + b.total_views) // (2 * b.total_views::HUGEINT))::DOUBLE / 1000000
            ELSE 0 END AS engagement_ratio,
       CASE WHEN b.subscriber_count >= 1000000 THEN 'Mega (1M+)'
            WHEN b.subscriber_count >= 100000 THEN 'Large (100K–1M)'
            WHEN b.subscriber_count >= 10000 THEN 'Mid (10K–100K)'
            WHEN b.subscriber_count >= 1000 THEN 'Small (1K–10K)'
            ELSE 'Micro (<1K)' END AS size_tier,
       CAST(CASE WHEN b.age_us >= 0 THEN b.age_us // 86400000000
                 ELSE -((-b.age_us) // 86400000000) END AS INTEGER) AS channel_age_days,
       d.tier_category
FROM base b LEFT JOIN dominant d USING (channel_id)
