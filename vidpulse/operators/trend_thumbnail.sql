-- The URL of the first present entry among maxres, high and default, or ''.
WITH i AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
)
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id,
       coalesce(coalesce(it.snippet.thumbnails['maxres'], it.snippet.thumbnails['high'],
                         it.snippet.thumbnails['default']).url, '') AS thumbnail_url
FROM i
