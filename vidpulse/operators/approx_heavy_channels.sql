-- Keys carrying at least 1% of keyed messages, with exact counts.
WITH k AS (SELECT key, count(*) AS messages FROM channel_messages WHERE key IS NOT NULL GROUP BY key),
     n AS (SELECT count(*) AS total FROM channel_messages WHERE key IS NOT NULL)
SELECT decode(key) AS channel_id, messages FROM k, n WHERE messages >= 0.01 * total
