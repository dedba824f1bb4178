-- Trend-run channels resolved through their uploads playlist to video ids.
WITH p AS (
    SELECT run_id, unnest(string_split(coalesce(channel_ids, ''), ',')) AS piece,
           unnest(generate_series(1, len(string_split(coalesce(channel_ids, ''), ',')))) AS raw_pos
    FROM trend_runs
), k AS (
    SELECT run_id, raw_pos, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS channel_id FROM p
), ids AS (
    SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY raw_pos) AS INTEGER) AS pos, channel_id
    FROM k WHERE channel_id <> ''
), ci AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM channel_responses WHERE ok AND len(items) > 0
), chl AS (
    SELECT it.id AS channel_id, it.contentDetails.relatedPlaylists.uploads AS playlist_id,
           row_number() OVER (PARTITION BY it.id ORDER BY batch_id DESC, item_pos DESC) AS rn
    FROM ci WHERE it.id IS NOT NULL
), pl AS (
    SELECT requested_ids[1] AS playlist_id, items,
           row_number() OVER (PARTITION BY requested_ids[1] ORDER BY batch_id DESC) AS rn
    FROM playlist_responses WHERE ok AND requested_ids[1] IS NOT NULL
), pli AS (
    SELECT playlist_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM pl WHERE rn = 1 AND len(items) > 0
)
SELECT ids.run_id, ids.pos, CAST(pli.item_pos AS INTEGER) AS item_pos, ids.channel_id,
       pli.it.contentDetails.videoId AS video_id
FROM ids JOIN chl ON chl.channel_id = ids.channel_id AND chl.rn = 1 AND chl.playlist_id IS NOT NULL
JOIN pli ON pli.playlist_id = chl.playlist_id
WHERE pli.it.contentDetails.videoId IS NOT NULL AND pli.it.contentDetails.videoId <> ''
