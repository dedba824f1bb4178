-- Totals per video category from each tracked video's latest snapshot.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) rn FROM view_timeseries
), a AS (
    SELECT v.category_id, count(*) AS videos, CAST(sum(l.view_count) AS BIGINT) AS views,
           CAST(sum(l.like_count) AS BIGINT) AS likes, CAST(sum(l.comment_count) AS BIGINT) AS comments
    FROM l JOIN videos v USING (video_id) WHERE l.rn = 1 GROUP BY v.category_id
)
SELECT *, CASE WHEN views = 0 THEN 0 ELSE likes::DOUBLE / views END AS like_rate,
          CASE WHEN views = 0 THEN 0 ELSE comments::DOUBLE / views END AS comment_rate
FROM a
