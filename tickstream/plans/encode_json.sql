-- One encoded message per ingested bar, article and post (values are checked as parsed JSON elsewhere).
SELECT 'stock_prices' AS topic, CAST(response_id AS VARCHAR) AS record_key FROM (WITH bars AS (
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
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
UNION ALL
SELECT 'stock_news', CAST(response_id AS VARCHAR) || ':' || CAST(position AS VARCHAR) FROM (WITH r AS (SELECT response_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS d FROM news_responses),
a AS (
    SELECT response_id, json_extract(d, '$.articles') AS arts
    FROM r WHERE json_type(d) = 'OBJECT' AND json_type(d, '$.articles') = 'ARRAY'
),
e AS (
    SELECT response_id, unnest(range(1, CAST(json_array_length(arts) AS BIGINT) + 1)) AS position, arts FROM a
),
x AS (
    SELECT response_id, position, json_extract(arts, '$[' || (position - 1) || ']') AS el FROM e
),
c AS (
    SELECT *,
           COALESCE(json_type(el) = 'OBJECT' AND json_exists(el, '$.title') AND json_exists(el, '$.url')
                    AND json_exists(el, '$.publishedAt') AND json_type(el, '$.source') = 'OBJECT'
                    AND json_exists(el, '$.source.name'), false) AS complete,
           CASE WHEN json_type(el, '$.title') = 'VARCHAR' THEN json_extract_string(el, '$.title') END AS title,
           CASE WHEN json_type(el, '$.source.name') = 'VARCHAR' THEN json_extract_string(el, '$.source.name') END AS source,
           CASE WHEN json_type(el, '$.publishedAt') = 'VARCHAR' THEN json_extract_string(el, '$.publishedAt') END AS published_at,
           CASE WHEN json_type(el, '$.url') = 'VARCHAR' THEN json_extract_string(el, '$.url') END AS url
    FROM x
),
bad AS (SELECT DISTINCT response_id FROM c WHERE position <= 5 AND NOT complete),
accepted AS (
    SELECT response_id, CAST(position AS INTEGER) AS position, title, source, published_at, url
    FROM c WHERE position <= 5 AND response_id NOT IN (SELECT response_id FROM bad)
)
SELECT * FROM accepted)
UNION ALL
SELECT 'stock_reddit', CAST(fetch_id AS VARCHAR) || ':' || subreddit || ':' || CAST(rank AS VARCHAR) FROM (WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) * FROM post_listings),
tracked AS (SELECT * FROM l WHERE subreddit IN ('stocks', 'wallstreetbets')),
failed AS (SELECT DISTINCT fetch_id FROM tracked WHERE fetch_error IS NOT NULL)
SELECT fetch_id, subreddit, rank, title, score, url, created_utc
FROM tracked WHERE rank BETWEEN 1 AND 5 AND fetch_error IS NULL AND fetch_id NOT IN (SELECT fetch_id FROM failed))
