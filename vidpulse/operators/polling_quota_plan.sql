-- Every poll of every video, run by run: the next run follows from the age at the last one.
WITH RECURSIVE v AS (
  SELECT video_id, published_at, next_poll_at FROM videos WHERE status = 'active' AND next_poll_at IS NOT NULL
), polls AS (
  SELECT video_id, published_at,
         greatest(0, CAST(ceil((epoch_us(next_poll_at) - epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00')) / 3e8) AS BIGINT)) AS run
  FROM v
  UNION ALL
  SELECT video_id, published_at,
         run + CASE WHEN epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') + run * 300000000 - epoch_us(published_at) <= 3600000000 THEN 1
                    WHEN epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') + run * 300000000 - epoch_us(published_at) <= 7200000000 THEN 3
                    ELSE 12 END
  FROM polls WHERE run < 288
), per_run AS (
  SELECT r.run, count(p.run) AS due FROM range(288) AS r(run) LEFT JOIN polls AS p ON p.run = r.run GROUP BY r.run
), requests AS (
  SELECT run, due, CAST(ceil(due / 50) AS BIGINT) AS requests FROM per_run
), total AS (
  SELECT *, CAST(sum(requests) OVER (ORDER BY run) AS BIGINT) AS so_far FROM requests
)
SELECT TIMESTAMPTZ '2025-12-01 00:00:00+00' + run * INTERVAL 5 MINUTE AS run_at, due AS due_videos, requests,
       so_far AS requests_so_far, CAST(ceil(so_far / 10000) AS BIGINT) AS keys_needed
FROM total
