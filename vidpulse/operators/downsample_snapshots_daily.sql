-- The last snapshot per video per UTC day.
SELECT id, video_id, scraped_at, view_count, like_count, comment_count FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)
                                 ORDER BY scraped_at DESC, id DESC) AS rn
    FROM view_timeseries) WHERE rn = 1
