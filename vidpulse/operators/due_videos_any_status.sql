-- Every video whose next poll time has come, whatever its status.
SELECT video_id, published_at, next_poll_at, status FROM videos
WHERE next_poll_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
ORDER BY next_poll_at, video_id
