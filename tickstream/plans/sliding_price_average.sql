-- Mean price per symbol over one-hour windows starting every fifteen minutes.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
p AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol,
           CAST(COALESCE(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END) AS FLOAT) AS price
    FROM j WHERE topic = 'stock_prices'
),
w AS (
    SELECT symbol, price, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', "timestamp")) - INTERVAL 15 MINUTE * k AS ws
    FROM p, range(0, 4) AS r(k) WHERE symbol IS NOT NULL AND price IS NOT NULL
)
SELECT symbol, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 1 HOUR) AS window_end,
       count(*) AS messages, avg(CAST(price AS DOUBLE)) AS avg_price
FROM w GROUP BY 1, 2, 3
