-- End-of-day views per video and UTC day, and the gain over the previous day with data.
WITH d AS (
    SELECT video_id, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, view_count,
           row_number() OVER (PARTITION BY video_id, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY scraped_at DESC, id DESC) AS rn
    FROM view_timeseries
)
SELECT video_id, day, view_count AS end_views,
       view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS gain
FROM d WHERE rn = 1
