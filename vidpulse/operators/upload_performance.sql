WITH first_day AS (
  SELECT v.video_id, v.channel_id, v.published_at, arg_max(s.view_count, (s.scraped_at, s.id)) AS views
  FROM videos AS v JOIN view_timeseries AS s USING (video_id)
  WHERE s.scraped_at >= v.published_at AND s.scraped_at < v.published_at + INTERVAL 24 HOUR
  GROUP BY ALL
), listed AS (
  SELECT *, list_sort(coalesce(list(views) OVER (PARTITION BY channel_id ORDER BY published_at, video_id
                                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), [])) AS before
  FROM first_day
), found AS (
  SELECT *, len(before) AS n, before[(len(before) + 1) // 2] AS usual FROM listed
)
SELECT video_id, channel_id, published_at, views AS first_day_views, CAST(n AS INTEGER) AS compared, usual AS usual_views,
       CASE WHEN n > 0 THEN CAST(1 + len(list_filter(before, lambda x: x > views)) AS INTEGER) END AS rank,
       CASE WHEN usual <> 0 THEN views / usual END AS performance
FROM found
