-- Distinct news-topic messages with their envelope (the text, with invalid bytes replaced, is checked in tests).
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp"
FROM feed_log WHERE topic = 'stock_news'
