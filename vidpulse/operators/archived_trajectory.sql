-- Archived snapshots of the video with the most archived snapshots.
WITH pick AS (
    SELECT video_id FROM view_timeseries_archive GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 1
)
SELECT original_id, scraped_at, view_count, like_count, comment_count, archived_at
FROM view_timeseries_archive WHERE video_id = (SELECT video_id FROM pick)
ORDER BY scraped_at, original_id
