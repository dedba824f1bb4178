-- Trend runs resolved to their uploads, one wide record per run, channel piece and playlist item.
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
), res AS (
    SELECT ids.run_id, pli.it.contentDetails.videoId AS video_id
    FROM ids JOIN chl ON chl.channel_id = ids.channel_id AND chl.rn = 1 AND chl.playlist_id IS NOT NULL
    JOIN pli ON pli.playlist_id = chl.playlist_id
    WHERE pli.it.contentDetails.videoId IS NOT NULL AND pli.it.contentDetails.videoId <> ''
), vi AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
), vl AS (
    SELECT * FROM (
        SELECT it.id AS vid, it, row_number() OVER (PARTITION BY it.id ORDER BY batch_id DESC, item_pos DESC) AS rn
        FROM vi WHERE it.id IS NOT NULL) WHERE rn = 1
)
SELECT res.run_id, it.id AS video_id, coalesce(it.snippet.channelTitle, '') AS channel_title, t.project_category AS project_category,
       coalesce(it.snippet.title, '') AS title, coalesce(it.snippet.description, '') AS description,
       TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
       coalesce(coalesce(it.snippet.thumbnails['maxres'], it.snippet.thumbnails['high'],
                         it.snippet.thumbnails['default']).url, '') AS thumbnail_url,
       coalesce(it.snippet.tags, CAST([] AS VARCHAR[])) AS tags, it.snippet.categoryId AS category_id,
       coalesce(it.snippet.liveBroadcastContent, 'none') AS live_broadcast_content,
       coalesce(TRY_CAST(it.statistics.viewCount AS BIGINT), 0) AS view_count,
       coalesce(TRY_CAST(it.statistics.likeCount AS BIGINT), 0) AS like_count,
       coalesce(TRY_CAST(it.statistics.commentCount AS BIGINT), 0) AS comment_count,
       coalesce(it.contentDetails.duration, '') AS duration, coalesce(it.contentDetails.dimension, '') AS dimension,
       coalesce(it.contentDetails.definition, '') AS definition, coalesce(it.contentDetails.caption, '') AS caption,
       coalesce(it.contentDetails.licensedContent, false) AS licensed_content,
       coalesce(it.contentDetails.projection, '') AS projection,
       coalesce(it.topicDetails.topicCategories, CAST([] AS VARCHAR[])) AS topic_categories,
       coalesce(it.status.uploadStatus, '') AS upload_status, coalesce(it.status.privacyStatus, '') AS privacy_status,
       coalesce(it.status.embeddable, true) AS embeddable,
       coalesce(it.status.publicStatsViewable, true) AS public_stats_viewable,
       t.requested_at AS captured_at
FROM res JOIN vl ON vl.vid = res.video_id JOIN trend_runs t ON t.run_id = res.run_id
