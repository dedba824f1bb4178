-- The cleaned seeds merged into the channel table at 2025-12-01 UTC.
WITH s AS (
    SELECT line_no,
           substr(regexp_replace(coalesce(channel_id, ''), '^\s+|\s+$', '', 'g'), 1, 64) AS channel_id,
           regexp_replace(coalesce(channel_title, ''), '^\s+|\s+$', '', 'g') AS channel_title,
           nullif(regexp_replace(coalesce(country, ''), '^\s+|\s+$', '', 'g'), '') AS country,
           regexp_replace(coalesce(subscriber_count, ''), '^\s+|\s+$', '', 'g') AS subs,
           regexp_replace(coalesce(total_views, ''), '^\s+|\s+$', '', 'g') AS views,
           regexp_replace(coalesce(uploads_playlist_id, ''), '^\s+|\s+$', '', 'g') AS pl
    FROM channel_seeds
), accepted AS (
    SELECT line_no, channel_id, channel_title, country,
           CASE WHEN subs = '' THEN 0 ELSE TRY_CAST(subs AS BIGINT) END AS subscriber_count,
           CASE WHEN views = '' THEN 0 ELSE TRY_CAST(views AS BIGINT) END AS total_views,
           CASE WHEN pl = '' THEN NULL ELSE string_split(pl, '=')[-1] END AS uploads_playlist_id
    FROM s
    WHERE channel_id <> ''
      AND (subs = '' OR (regexp_full_match(subs, '[+-]?[0-9]+') AND TRY_CAST(subs AS BIGINT) IS NOT NULL))
      AND (views = '' OR (regexp_full_match(views, '[+-]?[0-9]+') AND TRY_CAST(views AS BIGINT) IS NOT NULL))
), seeds AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY line_no DESC) AS rn FROM accepted)
    WHERE rn = 1
)
SELECT coalesce(c.channel_id, s.channel_id) AS channel_id,
       CASE WHEN s.channel_id IS NOT NULL THEN s.channel_title ELSE c.channel_title END AS channel_title,
       c.channel_description, c.published_at,
       CASE WHEN s.channel_id IS NOT NULL THEN s.country ELSE c.country END AS country,
       CASE WHEN s.channel_id IS NOT NULL THEN s.total_views ELSE c.total_views END AS total_views,
       CASE WHEN s.channel_id IS NOT NULL THEN s.subscriber_count ELSE c.subscriber_count END AS subscriber_count,
       CAST(CASE WHEN c.channel_id IS NULL THEN 0 ELSE c.video_count END AS INTEGER) AS video_count,
       CASE WHEN s.channel_id IS NOT NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE c.processed_at END AS processed_at,
       CASE WHEN c.channel_id IS NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE c.created_at END AS created_at,
       CASE WHEN s.channel_id IS NOT NULL THEN s.channel_title ELSE c.title END AS title,
       c.tier_category,
       CASE WHEN s.channel_id IS NOT NULL THEN s.uploads_playlist_id ELSE c.uploads_playlist_id END AS uploads_playlist_id,
       c.last_checked_at
FROM channel_stats c FULL OUTER JOIN seeds s ON c.channel_id = s.channel_id
