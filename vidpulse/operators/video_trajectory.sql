-- Snapshots of the video with the most snapshots, oldest first.
WITH pick AS (
    SELECT video_id FROM view_timeseries GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 1
)
SELECT * FROM view_timeseries WHERE video_id = (SELECT video_id FROM pick)
ORDER BY scraped_at, id
