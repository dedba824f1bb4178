-- Snapshots, first and last poll time and the longest gap per video.
WITH t AS (
    SELECT video_id, scraped_at, count(*) AS n FROM view_timeseries GROUP BY video_id, scraped_at
), g AS (
    SELECT *, epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER (PARTITION BY video_id ORDER BY scraped_at)) AS gap
    FROM t
)
SELECT video_id, CAST(sum(n) AS BIGINT) AS snapshots, min(scraped_at) AS first_scraped_at,
       max(scraped_at) AS last_scraped_at, CAST(max(gap) // 1000000 AS BIGINT) AS max_gap_seconds
FROM g GROUP BY video_id
