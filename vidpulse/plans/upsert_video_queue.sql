-- Seeded channels' latest uploads enqueued or revived, metadata untouched.
WITH ch AS (
    SELECT channel_id,
           string_split(regexp_replace(uploads_playlist_id, '^\s+|\s+$', '', 'g'), '=')[-1] AS playlist_id
    FROM channel_stats WHERE uploads_playlist_id IS NOT NULL AND uploads_playlist_id <> ''
), pi AS (
    SELECT batch_id, requested_ids, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM playlist_responses WHERE ok AND len(items) > 0
), up AS (
    SELECT batch_id, item_pos, requested_ids[1] AS playlist_id, it.snippet.resourceId.videoId AS video_id,
           coalesce(TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ), TIMESTAMPTZ '2025-12-01 00:00:00+00') AS added_at
    FROM pi WHERE it.snippet.resourceId.videoId IS NOT NULL AND it.snippet.resourceId.videoId <> ''
), j AS (
    SELECT ch.channel_id, up.video_id, up.added_at,
           row_number() OVER (PARTITION BY ch.channel_id, up.video_id ORDER BY up.batch_id DESC, up.item_pos DESC) AS rn
    FROM ch JOIN up USING (playlist_id)
), page AS (
    SELECT * FROM (
        SELECT channel_id, video_id, added_at,
               row_number() OVER (PARTITION BY channel_id ORDER BY added_at DESC, video_id) AS k
        FROM j WHERE rn = 1) WHERE k <= 50
)
, chg AS (
    SELECT * FROM (
        SELECT video_id, channel_id, added_at AS published_at,
               row_number() OVER (PARTITION BY video_id ORDER BY channel_id DESC) AS r
        FROM page) WHERE r = 1
)
SELECT coalesce(v.video_id, c.video_id) AS video_id,
       CASE WHEN c.video_id IS NOT NULL THEN c.channel_id ELSE v.channel_id END AS channel_id,
       CASE WHEN c.video_id IS NOT NULL THEN c.published_at ELSE v.published_at END AS published_at,
       CASE WHEN c.video_id IS NOT NULL THEN 'active' ELSE v.status END AS status,
       CASE WHEN c.video_id IS NOT NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE v.last_polled_at END AS last_polled_at,
       CASE WHEN c.video_id IS NOT NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE v.next_poll_at END AS next_poll_at,
       CASE WHEN v.video_id IS NULL THEN CAST(1.00 AS DECIMAL(5,2)) ELSE v.current_interval_hours END AS current_interval_hours,
       CASE WHEN v.video_id IS NULL THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE v.created_at END AS created_at,
       v.title, v.description, v.thumbnail_url, v.tags, v.category_id, v.duration
FROM videos v FULL OUTER JOIN chg c ON v.video_id = c.video_id
