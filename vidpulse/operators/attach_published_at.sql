-- Stats rows of known videos with the stored published time.
WITH i AS (
    SELECT batch_id, fetched_at, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
), s AS (
    SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id, fetched_at AS scraped_at,
           it.statistics.viewCount AS v, it.statistics.likeCount AS l, it.statistics.commentCount AS m
    FROM i
    WHERE it.id IS NOT NULL
)
SELECT s.batch_id, s.item_pos, s.video_id, s.scraped_at, v.published_at
FROM s JOIN videos v USING (video_id)
WHERE (s.v IS NULL OR (regexp_full_match(s.v, '[+-]?[0-9]+') AND TRY_CAST(s.v AS BIGINT) IS NOT NULL))
  AND (s.l IS NULL OR (regexp_full_match(s.l, '[+-]?[0-9]+') AND TRY_CAST(s.l AS BIGINT) IS NOT NULL))
  AND (s.m IS NULL OR (regexp_full_match(s.m, '[+-]?[0-9]+') AND TRY_CAST(s.m AS BIGINT) IS NOT NULL))
