-- Backfill candidates and whether some successful reply returned them.
WITH vi AS (
    SELECT unnest(items) AS it FROM video_responses WHERE ok AND len(items) > 0
), fetched AS (
    SELECT DISTINCT it.id AS video_id FROM vi WHERE it.id IS NOT NULL AND it.id <> ''
)
SELECT v.video_id, f.video_id IS NOT NULL AS found
FROM videos v LEFT JOIN fetched f USING (video_id) WHERE v.title IS NULL
