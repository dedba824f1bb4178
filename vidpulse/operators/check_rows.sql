-- Rows violating the declared column rules, with sorted distinct reasons.
WITH c AS (
    SELECT 'channel_stats' AS table_name, channel_id AS row_key, list_sort(list_distinct(list_filter([
        CASE WHEN channel_id IS NULL THEN 'channel_id:null' END,
        CASE WHEN channel_title IS NULL THEN 'channel_title:null' END,
        CASE WHEN total_views IS NULL THEN 'total_views:null' END,
        CASE WHEN subscriber_count IS NULL THEN 'subscriber_count:null' END,
        CASE WHEN video_count IS NULL THEN 'video_count:null' END,
        CASE WHEN processed_at IS NULL THEN 'processed_at:null' END,
        CASE WHEN created_at IS NULL THEN 'created_at:null' END,
        CASE WHEN total_views < 0 THEN 'total_views:negative' END,
        CASE WHEN subscriber_count < 0 THEN 'subscriber_count:negative' END,
        CASE WHEN video_count < 0 THEN 'video_count:negative' END,
        CASE WHEN length(channel_id) > 64 THEN 'channel_id:length' END,
        CASE WHEN length(uploads_playlist_id) > 64 THEN 'uploads_playlist_id:length' END,
        CASE WHEN length(tier_category) > 64 THEN 'tier_category:length' END,
        CASE WHEN length(channel_title) > 255 THEN 'channel_title:length' END,
        CASE WHEN length(title) > 255 THEN 'title:length' END,
        CASE WHEN length(country) > 10 THEN 'country:length' END], lambda x: x IS NOT NULL))) AS reasons
    FROM channel_stats
    UNION ALL
    SELECT 'videos', video_id, list_sort(list_distinct(list_filter([
        CASE WHEN video_id IS NULL THEN 'video_id:null' END,
        CASE WHEN channel_id IS NULL THEN 'channel_id:null' END,
        CASE WHEN published_at IS NULL THEN 'published_at:null' END,
        CASE WHEN status IS NULL THEN 'status:null' END,
        CASE WHEN current_interval_hours IS NULL THEN 'current_interval_hours:null' END,
        CASE WHEN created_at IS NULL THEN 'created_at:null' END,
        CASE WHEN length(video_id) > 64 THEN 'video_id:length' END,
        CASE WHEN length(channel_id) > 64 THEN 'channel_id:length' END,
        CASE WHEN length(status) > 16 THEN 'status:length' END,
        CASE WHEN status NOT IN ('active', 'archived', 'deleted') THEN 'status:value' END,
        CASE WHEN current_interval_hours <= 0 THEN 'current_interval_hours:nonpositive' END,
        CASE WHEN length(title) > 255 THEN 'title:length' END,
        CASE WHEN length(category_id) > 16 THEN 'category_id:length' END,
        CASE WHEN length(duration) > 32 THEN 'duration:length' END], lambda x: x IS NOT NULL)))
    FROM videos
    UNION ALL
    SELECT 'view_timeseries', CAST(id AS VARCHAR), list_sort(list_distinct(list_filter([
        CASE WHEN id IS NULL THEN 'id:null' END,
        CASE WHEN video_id IS NULL THEN 'video_id:null' END,
        CASE WHEN scraped_at IS NULL THEN 'scraped_at:null' END,
        CASE WHEN view_count IS NULL THEN 'view_count:null' END,
        CASE WHEN like_count IS NULL THEN 'like_count:null' END,
        CASE WHEN comment_count IS NULL THEN 'comment_count:null' END,
        CASE WHEN view_count < 0 THEN 'view_count:negative' END,
        CASE WHEN like_count < 0 THEN 'like_count:negative' END,
        CASE WHEN comment_count < 0 THEN 'comment_count:negative' END,
        CASE WHEN length(video_id) > 64 THEN 'video_id:length' END], lambda x: x IS NOT NULL)))
    FROM view_timeseries
)
SELECT * FROM c WHERE len(reasons) > 0
