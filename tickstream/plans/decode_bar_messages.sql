-- Every distinct price-topic message decoded to the producer's bar; wrong JSON types give NULL.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_prices'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
)
SELECT "partition", "offset",
       CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol, CASE WHEN json_type(d, '$.date') = 'VARCHAR' THEN json_extract_string(d, '$.date') END AS date,
       CASE WHEN json_type(d, '$.open') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.open')::DOUBLE END AS open, CASE WHEN json_type(d, '$.high') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.high')::DOUBLE END AS high, CASE WHEN json_type(d, '$.low') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.low')::DOUBLE END AS low, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END AS close,
       CASE WHEN json_type(d, '$.volume') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(d, '$.volume') AS BIGINT) END AS volume
FROM j
