-- Uploads (last listing per playlist and video) with their last fetched metadata.
WITH pi AS (
    SELECT batch_id, requested_ids, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM playlist_responses WHERE ok AND len(items) > 0
), up AS (
    SELECT requested_ids[1] AS playlist_id, it.snippet.resourceId.videoId AS video_id,
           coalesce(TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ), TIMESTAMPTZ '2025-12-01 00:00:00+00') AS added_at,
           row_number() OVER (PARTITION BY requested_ids[1], it.snippet.resourceId.videoId
                              ORDER BY batch_id DESC, item_pos DESC) AS rn
    FROM pi WHERE it.snippet.resourceId.videoId IS NOT NULL AND it.snippet.resourceId.videoId <> ''
), vi AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
), meta AS (
    SELECT it.id AS video_id, TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
           it.snippet.title AS title, it.snippet.description AS description,
           coalesce(nullif(it.snippet.thumbnails['maxres'].url, ''), nullif(it.snippet.thumbnails['standard'].url, ''),
                    nullif(it.snippet.thumbnails['high'].url, ''), nullif(it.snippet.thumbnails['medium'].url, ''),
                    nullif(it.snippet.thumbnails['default'].url, '')) AS thumbnail_url,
           it.snippet.tags AS tags, it.snippet.categoryId AS category_id, it.contentDetails.duration AS duration,
           row_number() OVER (PARTITION BY it.id ORDER BY batch_id DESC, item_pos DESC) AS rn
    FROM vi WHERE it.id IS NOT NULL AND it.id <> ''
)
SELECT up.playlist_id, up.video_id, coalesce(m.published_at, up.added_at) AS published_at,
       m.title, m.description, m.thumbnail_url, m.tags, m.category_id, m.duration
FROM up LEFT JOIN (SELECT * FROM meta WHERE rn = 1) m USING (video_id)
WHERE up.rn = 1
