-- Distinct messages of the three feed topics, tagged by topic (text compared only where the bytes are valid UTF-8).
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
FROM feed_log WHERE topic IN ('stock_prices', 'stock_news', 'stock_reddit')
