-- The ten channels with the most views.
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, channel_id) AS INTEGER) AS rank,
       channel_id, channel_title, total_views
FROM channel_stats ORDER BY total_views DESC, channel_id LIMIT 10
