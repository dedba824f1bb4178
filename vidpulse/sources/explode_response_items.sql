-- Every returned item of every video request, with its 0-based position.
SELECT batch_id, CAST(item_pos AS INTEGER) AS item_pos, ok, fetched_at, it.id AS video_id FROM (
    SELECT batch_id, ok, fetched_at, unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM video_responses WHERE len(items) > 0)
