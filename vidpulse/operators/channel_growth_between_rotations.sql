-- Change of subscribers and views between a channel's consecutive archived rotations.
WITH o AS (
    SELECT channel_id, archived_at, subscriber_count, total_views,
           lag(archived_at) OVER w AS prev_archived_at,
           lag(subscriber_count) OVER w AS ps, lag(total_views) OVER w AS pv,
           row_number() OVER w AS rn
    FROM channel_stats_archive
    WINDOW w AS (PARTITION BY channel_id ORDER BY archived_at, archive_id)
)
SELECT channel_id, archived_at, prev_archived_at, subscriber_count - ps AS subscriber_delta,
       total_views - pv AS views_delta
FROM o WHERE rn > 1
