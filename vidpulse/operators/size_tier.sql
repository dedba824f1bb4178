-- Subscriber size tier; NULL counts as the smallest.
SELECT channel_id, subscriber_count,
       CASE WHEN subscriber_count >= 1000000 THEN 'Mega (1M+)'
            WHEN subscriber_count >= 100000 THEN 'Large (100K–1M)'
            WHEN subscriber_count >= 10000 THEN 'Mid (10K–100K)'
            WHEN subscriber_count >= 1000 THEN 'Small (1K–10K)'
            ELSE 'Micro (<1K)' END AS size_tier
FROM channel_stats
