-- Snapshots whose view count fell below the previous snapshot's.
WITH o AS (
    SELECT id, video_id, scraped_at, view_count,
           lag(view_count) OVER (PARTITION BY video_id ORDER BY scraped_at, id) AS prev_view_count
    FROM view_timeseries
)
SELECT * FROM o WHERE view_count < prev_view_count
