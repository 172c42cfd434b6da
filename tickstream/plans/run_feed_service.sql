-- Sink sizes after both streams drain the log.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
h AS (
    SELECT COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END, CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline FROM j WHERE topic = 'stock_news'
)
SELECT 'stock_prices' AS sink, count(*) AS rows FROM m WHERE topic = 'stock_prices'
UNION ALL
SELECT 'stock_news_sentiment', count(DISTINCT headline) FROM h WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*')
