-- Videos of the channel with the most videos (ties: smallest id).
WITH pick AS (
    SELECT channel_id FROM videos GROUP BY channel_id ORDER BY count(*) DESC, channel_id LIMIT 1
)
SELECT video_id, channel_id, published_at, status, last_polled_at, next_poll_at,
       current_interval_hours, created_at
FROM videos WHERE channel_id = (SELECT channel_id FROM pick)
ORDER BY published_at DESC, video_id
