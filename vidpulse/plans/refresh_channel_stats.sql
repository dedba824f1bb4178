-- Refresh replies applied to the channel table: the last good item per id
-- overwrites snippet fields and counts; new ids are inserted.
WITH i AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM channel_responses WHERE ok AND len(items) > 0
), c AS (
    SELECT batch_id, item_pos, it,
           nullif(it.statistics.viewCount, '') AS v, nullif(it.statistics.subscriberCount, '') AS s,
           nullif(it.statistics.videoCount, '') AS n
    FROM i WHERE it.id IS NOT NULL AND it.id <> ''
), r AS (
    SELECT batch_id, item_pos, it.id AS channel_id, coalesce(it.snippet.title, '') AS channel_title,
           it.snippet.description AS channel_description, TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
           it.snippet.country AS country,
           coalesce(CAST(v AS BIGINT), 0) AS total_views, coalesce(CAST(s AS BIGINT), 0) AS subscriber_count,
           coalesce(CAST(n AS BIGINT), 0) AS video_count,
           row_number() OVER (PARTITION BY it.id ORDER BY batch_id DESC, item_pos DESC) AS rn
    FROM c
    WHERE (v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL))
      AND (s IS NULL OR (regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL))
      AND (n IS NULL OR (regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL))
), n AS (SELECT * FROM r WHERE rn = 1)
SELECT coalesce(c.channel_id, n.channel_id) AS channel_id,
       CASE WHEN n.channel_id IS NOT NULL THEN n.channel_title ELSE c.channel_title END AS channel_title,
       CASE WHEN n.channel_id IS NOT NULL THEN n.channel_description ELSE c.channel_description END AS channel_description,
       CASE WHEN n.channel_id IS NOT NULL THEN n.published_at ELSE c.published_at END AS published_at,
       CASE WHEN n.channel_id IS NOT NULL THEN n.country ELSE c.country END AS country,
       CASE WHEN n.channel_id IS NOT NULL THEN n.total_views ELSE c.total_views END AS total_views,
       CASE WHEN n.channel_id IS NOT NULL THEN n.subscriber_count ELSE c.subscriber_count END AS subscriber_count,
       CAST(CASE WHEN n.channel_id IS NOT NULL THEN n.video_count ELSE c.video_count END AS INTEGER) AS video_count,
       CASE WHEN n.channel_id IS NOT NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE c.processed_at END AS processed_at,
       CASE WHEN c.channel_id IS NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE c.created_at END AS created_at,
       c.title, c.tier_category, c.uploads_playlist_id, c.last_checked_at
FROM channel_stats c FULL OUTER JOIN n ON c.channel_id = n.channel_id
