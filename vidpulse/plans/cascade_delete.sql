-- Snapshots that survive removing channels absent from the seed list.
WITH keep AS (
    SELECT DISTINCT regexp_replace(channel_id, '^\s+|\s+$', '', 'g') AS channel_id
    FROM channel_seeds WHERE channel_id IS NOT NULL
), removed AS (
    SELECT channel_id FROM channel_stats WHERE channel_id NOT IN (SELECT channel_id FROM keep)
), gone AS (
    SELECT video_id FROM videos WHERE channel_id IN (SELECT channel_id FROM removed) AND video_id IS NOT NULL
)
SELECT * FROM view_timeseries WHERE video_id NOT IN (SELECT video_id FROM gone)
