-- Channels not refreshed since 2025-11-24 UTC, freshest first.
SELECT channel_id, channel_title, processed_at FROM channel_stats
WHERE processed_at < TIMESTAMPTZ '2025-11-24 00:00:00+00'
ORDER BY processed_at DESC, channel_id
