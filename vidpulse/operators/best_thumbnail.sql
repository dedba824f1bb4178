-- The best thumbnail quality with a non-empty URL of each returned video.
WITH i AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
)
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id,
       coalesce(nullif(it.snippet.thumbnails['maxres'].url, ''), nullif(it.snippet.thumbnails['standard'].url, ''),
                nullif(it.snippet.thumbnails['high'].url, ''), nullif(it.snippet.thumbnails['medium'].url, ''),
                nullif(it.snippet.thumbnails['default'].url, '')) AS thumbnail_url
FROM i WHERE it.id IS NOT NULL AND it.id <> ''
