-- Daily OHLC per symbol from stored prices (price, else close), ordered by (timestamp, partition, offset).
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
           CAST(COALESCE(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END) AS FLOAT) AS price
    FROM j
)
SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       arg_min(price, ("timestamp", "partition", "offset")) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", "partition", "offset")) AS close, count(*) AS messages
FROM p WHERE symbol IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
