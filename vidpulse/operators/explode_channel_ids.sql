-- One row per trimmed, non-blank piece of each run's channel list, 1-based.
WITH p AS (
    SELECT run_id, unnest(string_split(coalesce(channel_ids, ''), ',')) AS piece,
           unnest(generate_series(1, len(string_split(coalesce(channel_ids, ''), ',')))) AS raw_pos
    FROM trend_runs
), k AS (
    SELECT run_id, raw_pos, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS channel_id FROM p
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY raw_pos) AS INTEGER) AS pos, channel_id
FROM k WHERE channel_id <> ''
