-- Archived videos of the channel with the most archived videos.
WITH pick AS (
    SELECT channel_id FROM videos_archive GROUP BY channel_id ORDER BY count(*) DESC, channel_id LIMIT 1
)
SELECT archive_id, archived_at, video_id, published_at, status, current_interval_hours
FROM videos_archive WHERE channel_id = (SELECT channel_id FROM pick)
