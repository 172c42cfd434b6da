-- Forum-topic messages mentioning each cashtag symbol, per UTC hour.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
p AS (SELECT "timestamp", CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END AS title FROM j WHERE topic = 'stock_reddit'),
x AS (
    SELECT DISTINCT "timestamp", rowid_ AS id, unnest(regexp_extract_all(title, '\$([A-Z]{1,5})(?:[^A-Za-z0-9]|$)', 1)) AS symbol
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM p WHERE title IS NOT NULL)
)
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(DISTINCT id) AS messages
FROM x GROUP BY 1, 2
