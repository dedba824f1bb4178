-- Lower median of the videos' last views per day of age 1..30, as a running maximum.
WITH j AS (
    SELECT s.video_id, s.id, s.scraped_at, s.view_count,
           CAST(floor((epoch_us(s.scraped_at) - epoch_us(v.published_at)) / 86400000000.0) AS BIGINT) + 1 AS day
    FROM view_timeseries s JOIN videos v USING (video_id)
), last AS (
    SELECT video_id, day, view_count,
           row_number() OVER (PARTITION BY video_id, day ORDER BY scraped_at DESC, id DESC) AS rn
    FROM j WHERE day BETWEEN 1 AND 30
), med AS (
    SELECT day, quantile_disc(view_count, 0.5) AS m FROM last WHERE rn = 1 GROUP BY day
)
SELECT CAST(day AS INTEGER) AS day,
       CAST(max(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS views
FROM med
