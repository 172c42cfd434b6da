-- Symbols with at least one percent of a UTC month's decoded price messages, with exact counts.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
p AS (SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol FROM j WHERE topic = 'stock_prices'),
c AS (SELECT month, symbol, count(*) AS messages FROM p WHERE symbol IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, sum(messages) OVER (PARTITION BY month) AS total FROM c)
SELECT month, symbol, messages, messages / total AS share FROM n WHERE messages >= 0.01 * total
