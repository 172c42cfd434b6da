-- The literal price decoding: only a numeric 'price' field, as a 32-bit float.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_prices'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
)
SELECT "partition", "offset", CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol, CAST(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END AS FLOAT) AS price
FROM j
