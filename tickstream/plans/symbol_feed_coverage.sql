-- Per symbol: quote requests, accepted quotes, price messages, headlines naming it, forum posts naming it.
WITH accepted AS (
WITH bars AS (
    SELECT * FROM (
        -- explode_daily_bars
        WITH r AS (
            SELECT response_id, COALESCE(symbol, 'IBM') AS symbol, symbol = '' AS empty_symbol,
                   TRY(json_extract(body, '$."Time Series (Daily)"')) AS series
            FROM quote_responses
            WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        )
        SELECT response_id, symbol, list_max(json_keys(series)) AS date,
               json_extract(series, '$."' || list_max(json_keys(series)) || '"') AS bar
        FROM r
        WHERE NOT COALESCE(empty_symbol, false) AND json_type(series) = 'OBJECT' AND len(json_keys(series)) > 0
    )
),
typed AS (
    SELECT response_id, symbol, date,
           TRY_CAST(json_extract_string(bar, '$."1. open"') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(bar, '$."2. high"') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(bar, '$."3. low"') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(bar, '$."4. close"') AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(json_extract_string(bar, '$."5. volume"'), '\s*[+-]?\d+\s*')
                THEN TRY_CAST(trim(json_extract_string(bar, '$."5. volume"')) AS BIGINT) END AS volume
    FROM bars
)
SELECT * FROM typed
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
prices AS (
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
p AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol,
           CAST(COALESCE(CASE WHEN json_type(d, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.price')::DOUBLE END, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END) AS FLOAT) AS price
    FROM j WHERE topic = 'stock_prices'
)
SELECT "partition", "offset", symbol, price FROM p
),
heads AS (
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_news'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
)
SELECT "partition", "offset", COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END, CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
       CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source, CASE WHEN json_type(d, '$.published_at') = 'VARCHAR' THEN json_extract_string(d, '$.published_at') END AS published_at
FROM j
),
c AS (
    SELECT COALESCE(symbol, 'IBM') AS symbol, count(*) AS quote_requests, 0 AS accepted_quotes, 0 AS price_messages, 0 AS news_headlines, 0 AS forum_posts FROM quote_responses GROUP BY 1
    UNION ALL SELECT symbol, 0, count(*), 0, 0, 0 FROM accepted GROUP BY 1
    UNION ALL SELECT symbol, 0, 0, count(*), 0, 0 FROM prices WHERE symbol IS NOT NULL GROUP BY 1
    UNION ALL SELECT s, 0, 0, 0, count(*), 0 FROM (SELECT unnest(list_distinct(regexp_extract_all(headline, '\(([A-Z]{1,5})\)', 1))) AS s FROM heads) GROUP BY 1
    UNION ALL SELECT s, 0, 0, 0, 0, count(DISTINCT post_id) FROM (
        SELECT post_id, unnest(regexp_extract_all(title, '\$([A-Z]{1,5})(?:[^A-Za-z0-9]|$)', 1)) AS s
        FROM post_listings WHERE post_id IS NOT NULL AND title IS NOT NULL) GROUP BY 1
)
SELECT symbol, sum(quote_requests)::BIGINT AS quote_requests, sum(accepted_quotes)::BIGINT AS accepted_quotes,
       sum(price_messages)::BIGINT AS price_messages, sum(news_headlines)::BIGINT AS news_headlines,
       sum(forum_posts)::BIGINT AS forum_posts
FROM c GROUP BY symbol
