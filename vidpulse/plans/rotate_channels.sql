-- The channel table made of the seeds after a switch.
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
SELECT channel_id, channel_title, CAST(NULL AS VARCHAR) AS channel_description,
       CAST(NULL AS TIMESTAMPTZ) AS published_at, country, total_views, subscriber_count,
       CAST(0 AS INTEGER) AS video_count, TIMESTAMPTZ '2025-12-01 00:00:00+00' AS processed_at,
       TIMESTAMPTZ '2025-12-01 00:00:00+00' AS created_at, channel_title AS title,
       CAST(NULL AS VARCHAR) AS tier_category, uploads_playlist_id, CAST(NULL AS TIMESTAMPTZ) AS last_checked_at
FROM seeds
