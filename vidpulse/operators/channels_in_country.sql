-- Channels registered in the US.
SELECT * FROM channel_stats WHERE country = 'US'
