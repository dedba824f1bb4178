-- The ten most viewed videos by their latest snapshot.
WITH l AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY scraped_at DESC, id DESC) rn FROM view_timeseries
), top AS (
    SELECT video_id, view_count, like_count, comment_count FROM l WHERE rn = 1
    ORDER BY view_count DESC, video_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, video_id) AS INTEGER) AS rank,
       top.video_id, v.channel_id, v.title, top.view_count, top.like_count, top.comment_count
FROM top LEFT JOIN videos v USING (video_id)
