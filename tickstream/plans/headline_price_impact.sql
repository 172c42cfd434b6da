-- The price in force when a headline named a symbol, and the symbol's last price of the 24 hours after it.
WITH j AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))::JSON) = 'OBJECT' THEN TRY(decode(value))::JSON END AS d
    FROM feed_log
),
h AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source
    FROM j WHERE topic = 'stock_news'
),
p AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol,
           CAST(COALESCE(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END) AS FLOAT) AS price
    FROM j WHERE topic = 'stock_prices'
),
-- Of several prices at one instant the last one by partition and offset is in force.
prices AS (
    SELECT symbol, "timestamp" AS at, arg_max(price, ("partition", "offset")) AS price
    FROM p WHERE symbol IS NOT NULL AND price > 0 GROUP BY ALL
),
named AS (
    SELECT "partition", "offset", "timestamp", "timestamp" + INTERVAL 24 HOUR AS day_later,
           unnest(list_distinct(regexp_extract_all(headline, '\(([A-Z]{1,5})\)', 1))) AS symbol
    FROM h
),
matched AS (
    SELECT n.*, b.price AS price_before, CASE WHEN a.at > n."timestamp" THEN a.price END AS price_after
    FROM named n
    ASOF LEFT JOIN prices b ON n.symbol = b.symbol AND n."timestamp" >= b.at
    ASOF LEFT JOIN prices a ON n.symbol = a.symbol AND n.day_later >= a.at
)
SELECT "partition", "offset", symbol, "timestamp", price_before, price_after,
       CAST(price_after AS DOUBLE) / CAST(price_before AS DOUBLE) - 1 AS change
FROM matched
