-- Channels a seed switch adds, drops or changes.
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
, stored AS (
    SELECT channel_id, channel_title, country, subscriber_count, total_views,
           CASE WHEN regexp_replace(uploads_playlist_id, '^\s+|\s+$', '', 'g') = '' THEN NULL
                ELSE string_split(regexp_replace(uploads_playlist_id, '^\s+|\s+$', '', 'g'), '=')[-1] END AS uploads_playlist_id
    FROM channel_stats
)
SELECT coalesce(s.channel_id, c.channel_id) AS channel_id,
       CASE WHEN c.channel_id IS NULL THEN 'added' WHEN s.channel_id IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM seeds s FULL OUTER JOIN stored c ON s.channel_id = c.channel_id
WHERE c.channel_id IS NULL OR s.channel_id IS NULL
   OR s.channel_title IS DISTINCT FROM c.channel_title OR s.country IS DISTINCT FROM c.country
   OR s.subscriber_count IS DISTINCT FROM c.subscriber_count OR s.total_views IS DISTINCT FROM c.total_views
   OR s.uploads_playlist_id IS DISTINCT FROM c.uploads_playlist_id
