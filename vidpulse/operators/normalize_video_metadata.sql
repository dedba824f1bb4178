-- Stored metadata of each returned video with a non-empty id.
WITH i AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
)
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id,
       TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
       it.snippet.title AS title, it.snippet.description AS description,
       coalesce(nullif(it.snippet.thumbnails['maxres'].url, ''), nullif(it.snippet.thumbnails['standard'].url, ''),
                nullif(it.snippet.thumbnails['high'].url, ''), nullif(it.snippet.thumbnails['medium'].url, ''),
                nullif(it.snippet.thumbnails['default'].url, '')) AS thumbnail_url,
       it.snippet.tags AS tags, it.snippet.categoryId AS category_id, it.contentDetails.duration AS duration
FROM i WHERE it.id IS NOT NULL AND it.id <> ''
