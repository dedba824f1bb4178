-- The twenty videos with the largest view gain in the 24 h to 2025-12-01 UTC.
WITH s1 AS (
    SELECT video_id, view_count, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) rn
    FROM view_timeseries WHERE scraped_at <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
), s0 AS (
    SELECT video_id, view_count, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) rn
    FROM view_timeseries WHERE scraped_at <= TIMESTAMPTZ '2025-11-30 00:00:00+00'
), g AS (
    SELECT s1.video_id, s1.view_count - s0.view_count AS views_24h
    FROM s1 JOIN s0 ON s1.video_id = s0.video_id AND s1.rn = 1 AND s0.rn = 1
), top AS (
    SELECT * FROM g ORDER BY views_24h DESC, video_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY views_24h DESC, video_id) AS INTEGER) AS rank,
       top.video_id, v.channel_id, v.title, top.views_24h
FROM top LEFT JOIN videos v USING (video_id)
