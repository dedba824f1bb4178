-- Daily gains summed per video category, with the videos polled that day.
WITH d AS (
    SELECT video_id, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, view_count,
           row_number() OVER (PARTITION BY video_id, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY scraped_at DESC, id DESC) AS rn
    FROM view_timeseries
), g AS (
    SELECT video_id, day, view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS gain
    FROM d WHERE rn = 1
)
SELECT v.category_id, g.day, CAST(sum(g.gain) AS BIGINT) AS views_gained,
       count(DISTINCT g.video_id) AS videos_polled
FROM g JOIN videos v USING (video_id)
GROUP BY v.category_id, g.day
