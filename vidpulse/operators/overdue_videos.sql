-- Active videos more than an hour past their next poll time at 2025-12-01 UTC.
SELECT video_id, channel_id, next_poll_at,
       CAST((epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(next_poll_at)) // 60000000 AS BIGINT) AS overdue_minutes
FROM videos
WHERE status = 'active' AND next_poll_at < TIMESTAMPTZ '2025-11-30 23:00:00+00'
ORDER BY next_poll_at, video_id
