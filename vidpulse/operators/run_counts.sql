-- Per request: requested, fetched, vanished, failed and extra ids.
WITH r AS (
    SELECT batch_id, ok, list_distinct(list_filter(coalesce(requested_ids, []), lambda x: x IS NOT NULL)) AS req,
           list_distinct(list_filter(list_transform(coalesce(items, []), lambda x: x.id), lambda x: x IS NOT NULL)) AS ret
    FROM video_responses
), c AS (
    SELECT batch_id, ok, CAST(len(req) AS BIGINT) AS requested,
           CAST(len(list_filter(req, lambda x: list_contains(ret, x))) AS BIGINT) AS f,
           CAST(len(list_filter(ret, lambda x: NOT list_contains(req, x))) AS BIGINT) AS e
    FROM r
)
SELECT batch_id, requested,
       CASE WHEN ok THEN f ELSE 0 END AS fetched,
       CASE WHEN ok THEN requested - f ELSE 0 END AS vanished,
       CASE WHEN ok THEN 0 ELSE requested END AS failed,
       CASE WHEN ok THEN e ELSE 0 END AS extra
FROM c
