-- Whole 24-hour periods from publication to 2025-12-01 UTC, toward zero.
WITH a AS (
    SELECT channel_id, epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(published_at) AS age_us
    FROM channel_stats
)
SELECT channel_id,
       CAST(CASE WHEN age_us >= 0 THEN age_us // 86400000000
                 ELSE -((-age_us) // 86400000000) END AS INTEGER) AS channel_age_days
FROM a
