-- Most frequent non-NULL category per channel; ties to the smallest text.
WITH c AS (
    SELECT channel_id, category_id, count(*) AS n
    FROM videos WHERE category_id IS NOT NULL
    GROUP BY channel_id, category_id
)
SELECT channel_id, category_id AS tier_category FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY n DESC, category_id) AS rn FROM c
) WHERE rn = 1
