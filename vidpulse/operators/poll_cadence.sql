-- Next interval and poll time of each active video by its age at 2025-12-01 UTC.
WITH a AS (
    SELECT video_id, epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(published_at) AS age_us
    FROM videos WHERE status = 'active'
)
SELECT video_id,
       CAST(CASE WHEN age_us <= 3600000000 THEN 0.08 WHEN age_us <= 7200000000 THEN 0.25 ELSE 1.00 END AS DECIMAL(5,2)) AS interval_hours,
       make_timestamptz(epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') +
           CASE WHEN age_us <= 3600000000 THEN 298800000 WHEN age_us <= 7200000000 THEN 900000000 ELSE 3600000000 END) AS next_poll_at
FROM a
