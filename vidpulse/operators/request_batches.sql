-- The due list cut into requests of 50 ids, in due order.
WITH d AS (
    SELECT video_id, row_number() OVER (ORDER BY next_poll_at, video_id) AS n FROM videos
    WHERE status = 'active' AND next_poll_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
)
SELECT CAST((n - 1) // 50 AS BIGINT) AS batch_id, list(video_id ORDER BY n) AS ids FROM d GROUP BY 1
