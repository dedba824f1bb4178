-- New snapshot rows numbered after the largest stored id, in (batch, position) order.
WITH i AS (
    SELECT batch_id, fetched_at, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
), c AS (
    SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id, fetched_at AS scraped_at,
           it.statistics.viewCount AS v, it.statistics.likeCount AS l, it.statistics.commentCount AS m
    FROM i
), s AS (
    SELECT batch_id, item_pos, video_id, scraped_at,
           CASE WHEN v IS NULL THEN 0 ELSE CAST(v AS BIGINT) END AS view_count,
           CASE WHEN l IS NULL THEN 0 ELSE CAST(l AS BIGINT) END AS like_count,
           CASE WHEN m IS NULL THEN 0 ELSE CAST(m AS BIGINT) END AS comment_count
    FROM c
    WHERE video_id IS NOT NULL
      AND (v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL))
      AND (l IS NULL OR (regexp_full_match(l, '[+-]?[0-9]+') AND TRY_CAST(l AS BIGINT) IS NOT NULL))
      AND (m IS NULL OR (regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL))
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM view_timeseries) + row_number() OVER (ORDER BY batch_id, item_pos) AS BIGINT) AS id,
       batch_id, item_pos, video_id, scraped_at, view_count, like_count, comment_count
FROM s
