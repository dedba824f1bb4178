SELECT video_id, channel_id, published_at, status, last_polled_at, next_poll_at, current_interval_hours, created_at,
       title, description, thumbnail_url, tags, category_id, duration
FROM videos_archive
WHERE archived_at = TIMESTAMPTZ '2025-11-17 03:00:00+00'
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY archive_id DESC) = 1
