-- Duplicate primary keys and orphan foreign keys.
SELECT 'duplicate' AS kind, 'channel_stats' AS table_name, channel_id AS key_value, count(*) AS rows
FROM channel_stats GROUP BY channel_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate', 'videos', video_id, count(*) FROM videos GROUP BY video_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate', 'view_timeseries', CAST(id AS VARCHAR), count(*) FROM view_timeseries GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', 'videos', v.channel_id, count(*) FROM videos v
WHERE v.channel_id IS NOT NULL AND v.channel_id NOT IN (SELECT channel_id FROM channel_stats WHERE channel_id IS NOT NULL)
GROUP BY v.channel_id
UNION ALL
SELECT 'orphan', 'view_timeseries', s.video_id, count(*) FROM view_timeseries s
WHERE s.video_id IS NOT NULL AND s.video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)
GROUP BY s.video_id
