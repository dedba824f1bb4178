-- The 25-column trend record of every item of successful video replies.
WITH i AS (
    SELECT batch_id, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE ok AND len(items) > 0
)
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, it.id AS video_id, coalesce(it.snippet.channelTitle, '') AS channel_title, 'music' AS project_category,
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
       TIMESTAMPTZ '2025-12-01 00:00:00+00' AS captured_at
FROM i
