-- Uploads per channel per week starting Monday 00:00 UTC.
SELECT channel_id, CAST(date_trunc('week', published_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS uploads
FROM videos GROUP BY 1, 2
