-- The channel table with a missing title filled from the channel title.
SELECT channel_id, channel_title, channel_description, published_at, country, total_views, subscriber_count,
       video_count, processed_at, created_at, coalesce(title, channel_title) AS title, tier_category,
       uploads_playlist_id, last_checked_at
FROM channel_stats
