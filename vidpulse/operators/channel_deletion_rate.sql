-- Tracked, deleted and archived videos per channel.
SELECT channel_id, count(*) AS videos,
       count(*) FILTER (WHERE status = 'deleted') AS deleted,
       count(*) FILTER (WHERE status = 'archived') AS archived,
       (count(*) FILTER (WHERE status = 'deleted'))::DOUBLE / count(*) AS deleted_share
FROM videos GROUP BY channel_id
