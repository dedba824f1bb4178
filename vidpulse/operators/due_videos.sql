-- Active videos whose next poll time has come at 2025-12-01 UTC.
SELECT video_id, published_at, next_poll_at FROM videos
WHERE status = 'active' AND next_poll_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
ORDER BY next_poll_at, video_id
