-- Every archived channel row, latest rotation first.
SELECT * FROM channel_stats_archive ORDER BY archived_at DESC, archive_id
