WITH pieces AS (
  SELECT run_id, unnest(string_split(coalesce(channel_ids, ''), ',')) AS piece, generate_subscripts(string_split(coalesce(channel_ids, ''), ','), 1) AS i
  FROM trend_runs
), ids AS (
  SELECT trim(piece, E' \t\n\r') AS id, row_number() OVER (ORDER BY run_id, i) - 1 AS n
  FROM pieces WHERE trim(piece, E' \t\n\r') <> ''
)
SELECT n // 50 AS request_no, list(id ORDER BY n) AS ids FROM ids GROUP BY ALL
