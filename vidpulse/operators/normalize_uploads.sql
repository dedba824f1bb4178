-- Upload rows of successful playlist replies with a non-empty video id.
WITH i AS (
    SELECT batch_id, requested_ids, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM playlist_responses WHERE ok AND len(items) > 0
)
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, requested_ids[1] AS playlist_id,
       it.snippet.resourceId.videoId AS video_id,
       coalesce(TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ), TIMESTAMPTZ '2025-12-01 00:00:00+00') AS playlist_added_at
FROM i WHERE it.snippet.resourceId.videoId IS NOT NULL AND it.snippet.resourceId.videoId <> ''
