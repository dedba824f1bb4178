-- Ids a successful request asked for but did not get back.
WITH r AS (
    SELECT batch_id, unnest(list_distinct(requested_ids)) AS video_id,
           list_transform(coalesce(items, []), lambda x: x.id) AS returned
    FROM video_responses WHERE ok
)
SELECT batch_id, video_id FROM r WHERE NOT list_contains(returned, video_id)
