-- Channels with a stored uploads playlist, by id.
SELECT channel_id, uploads_playlist_id FROM channel_stats
WHERE uploads_playlist_id IS NOT NULL AND uploads_playlist_id <> ''
ORDER BY channel_id
