-- Per stored channel: videos, active videos, snapshots, views gained and latest poll.
WITH s AS (
    SELECT video_id, count(*) AS snapshots,
           arg_max(view_count, (scraped_at, id)) - arg_min(view_count, (scraped_at, id)) AS gained
    FROM view_timeseries GROUP BY video_id
), pc AS (
    SELECT v.channel_id, count(*) AS videos, count(*) FILTER (WHERE v.status = 'active') AS active_videos,
           CAST(coalesce(sum(s.snapshots), 0) AS BIGINT) AS snapshots, CAST(sum(s.gained) AS BIGINT) AS views_gained,
           max(v.last_polled_at) AS last_polled_at
    FROM videos v LEFT JOIN s USING (video_id) GROUP BY v.channel_id
)
SELECT c.channel_id, coalesce(pc.videos, 0) AS videos, coalesce(pc.active_videos, 0) AS active_videos,
       coalesce(pc.snapshots, 0) AS snapshots, pc.views_gained, pc.last_polled_at
FROM channel_stats c LEFT JOIN pc USING (channel_id)
