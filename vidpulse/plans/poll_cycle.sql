-- Successful polls applied in batch order: the last mention sets the poll
-- times (a vanish clears the next poll), the last return sets the
-- interval, any vanish marks the video deleted.
WITH ok AS (
    SELECT batch_id, fetched_at, requested_ids,
           list_filter(list_transform(coalesce(items, []), lambda x: x.id), lambda x: x IS NOT NULL) AS ret
    FROM video_responses WHERE ok
), ev AS (
    SELECT batch_id, fetched_at, unnest(list_distinct(ret)) AS video_id, true AS returned FROM ok
    UNION ALL
    SELECT batch_id, fetched_at, video_id, false FROM (
        SELECT batch_id, fetched_at, ret, unnest(list_distinct(requested_ids)) AS video_id FROM ok)
    WHERE NOT list_contains(ret, video_id)
), e AS (
    SELECT ev.*, epoch_us(ev.fetched_at) - epoch_us(v.published_at) AS age
    FROM ev JOIN videos v USING (video_id)
), c AS (
    SELECT *, CASE WHEN age <= 3600000000 THEN 0.08 WHEN age <= 7200000000 THEN 0.25 ELSE 1.00 END AS iv,
           make_timestamptz(epoch_us(fetched_at) + CASE WHEN age <= 3600000000 THEN 298800000
                                                        WHEN age <= 7200000000 THEN 900000000 ELSE 3600000000 END) AS nxt
    FROM e
), last AS (
    SELECT * FROM (
        SELECT video_id, fetched_at AS polled_at, CASE WHEN returned THEN nxt END AS next_poll,
               row_number() OVER (PARTITION BY video_id ORDER BY batch_id DESC) AS rn FROM c) WHERE rn = 1
), lastret AS (
    SELECT * FROM (
        SELECT video_id, iv, row_number() OVER (PARTITION BY video_id ORDER BY batch_id DESC) AS rn
        FROM c WHERE returned) WHERE rn = 1
), van AS (SELECT DISTINCT video_id FROM c WHERE NOT returned)
SELECT v.video_id, v.channel_id, v.published_at,
       CASE WHEN van.video_id IS NOT NULL THEN 'deleted' ELSE v.status END AS status,
       CASE WHEN l.video_id IS NOT NULL THEN l.polled_at ELSE v.last_polled_at END AS last_polled_at,
       CASE WHEN l.video_id IS NOT NULL THEN l.next_poll ELSE v.next_poll_at END AS next_poll_at,
       CAST(coalesce(r.iv, v.current_interval_hours) AS DECIMAL(5,2)) AS current_interval_hours,
       v.created_at, v.title, v.description, v.thumbnail_url, v.tags, v.category_id, v.duration
FROM videos v LEFT JOIN last l USING (video_id) LEFT JOIN lastret r USING (video_id) LEFT JOIN van USING (video_id)
