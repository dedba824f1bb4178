-- Snapshots without their repeated copies (smallest id kept).
SELECT * FROM view_timeseries WHERE id IN (
    SELECT min(id) FROM view_timeseries
    GROUP BY video_id, scraped_at, view_count, like_count, comment_count)
