-- The ten largest channels by subscribers with their rounded engagement ratio.
SELECT CAST(row_number() OVER (ORDER BY subscriber_count DESC, channel_id) AS INTEGER) AS rank,
       channel_id, channel_title, subscriber_count,
       CASE WHEN total_views > 0
            THEN ((2 * subscriber_count::HUGEINT * 100 * 1000000 + total_views) // (2 * total_views::HUGEINT))::DOUBLE / 1000000
            ELSE 0 END AS engagement_ratio
FROM channel_stats ORDER BY subscriber_count DESC, channel_id LIMIT 10
