-- Videos without a title take the six metadata columns of their last fetched item.
WITH vi AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
), meta AS (
    SELECT * FROM (
        SELECT it.id AS video_id, it.snippet.title AS title, it.snippet.description AS description,
               coalesce(nullif(it.snippet.thumbnails['maxres'].url, ''), nullif(it.snippet.thumbnails['standard'].url, ''),
                        nullif(it.snippet.thumbnails['high'].url, ''), nullif(it.snippet.thumbnails['medium'].url, ''),
                        nullif(it.snippet.thumbnails['default'].url, '')) AS thumbnail_url,
               it.snippet.tags AS tags, it.snippet.categoryId AS category_id, it.contentDetails.duration AS duration,
               row_number() OVER (PARTITION BY it.id ORDER BY batch_id DESC, item_pos DESC) AS rn
        FROM vi WHERE it.id IS NOT NULL AND it.id <> '') WHERE rn = 1
)
SELECT v.video_id, v.channel_id, v.published_at, v.status, v.last_polled_at, v.next_poll_at,
       v.current_interval_hours, v.created_at,
       CASE WHEN f THEN m.title ELSE v.title END AS title,
       CASE WHEN f THEN m.description ELSE v.description END AS description,
       CASE WHEN f THEN m.thumbnail_url ELSE v.thumbnail_url END AS thumbnail_url,
       CASE WHEN f THEN m.tags ELSE v.tags END AS tags,
       CASE WHEN f THEN m.category_id ELSE v.category_id END AS category_id,
       CASE WHEN f THEN m.duration ELSE v.duration END AS duration
FROM (SELECT *, title IS NULL AS cand FROM videos) v
LEFT JOIN meta m ON m.video_id = v.video_id AND v.cand,
LATERAL (SELECT m.video_id IS NOT NULL AS f)
