-- Seeded channels fanned out to the uploads their playlist replies list.
WITH ch AS (
    SELECT channel_id,
           string_split(regexp_replace(uploads_playlist_id, '^\s+|\s+$', '', 'g'), '=')[-1] AS playlist_id
    FROM channel_stats WHERE uploads_playlist_id IS NOT NULL AND uploads_playlist_id <> ''
), pi AS (
    SELECT batch_id, requested_ids, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM playlist_responses WHERE ok AND len(items) > 0
), up AS (
    SELECT batch_id, item_pos, requested_ids[1] AS playlist_id, it.snippet.resourceId.videoId AS video_id,
           coalesce(TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ), TIMESTAMPTZ '2025-12-01 00:00:00+00') AS playlist_added_at
    FROM pi WHERE it.snippet.resourceId.videoId IS NOT NULL AND it.snippet.resourceId.videoId <> ''
), j AS (
    SELECT ch.channel_id, up.video_id, up.playlist_added_at,
           row_number() OVER (PARTITION BY ch.channel_id, up.video_id ORDER BY up.batch_id DESC, up.item_pos DESC) AS rn
    FROM ch JOIN up USING (playlist_id)
)
SELECT channel_id, video_id, playlist_added_at FROM j WHERE rn = 1
