-- Messages whose price moved more than ten percent from the symbol's previous message.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_prices'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
),
p AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol,
           CAST(COALESCE(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END) AS FLOAT) AS price FROM j
),
w AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY "timestamp", "partition", "offset") AS prev_price
    FROM p WHERE symbol IS NOT NULL AND price > 0
)
SELECT symbol, "partition", "offset", "timestamp", prev_price, price,
       CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS change
FROM w WHERE prev_price IS NOT NULL AND abs(CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1) > 0.1
