-- All reject records of the three ingests (reason wording is free, so it is not compared).
WITH r AS (
    SELECT response_id, requested_at, COALESCE(symbol, 'IBM') AS symbol, symbol = '' AS empty_symbol,
           TRY(json_extract(body, '$."Time Series (Daily)"')) AS series
    FROM quote_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
e AS (
    SELECT response_id, requested_at, symbol, unnest(json_keys(series)) AS date, series,
           list_max(json_keys(series)) AS latest
    FROM r
    WHERE NOT COALESCE(empty_symbol, false) AND json_type(series) = 'OBJECT' AND len(json_keys(series)) > 0
),
v AS (SELECT *, json_extract(series, '$."' || date || '"') AS bar FROM e),
entries AS (
    SELECT response_id, requested_at, symbol, date,
           CASE WHEN regexp_full_match(json_extract_string(bar, '$."1. open"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."1. open"') AS DOUBLE) END AS open, CASE WHEN regexp_full_match(json_extract_string(bar, '$."2. high"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."2. high"') AS DOUBLE) END AS high, CASE WHEN regexp_full_match(json_extract_string(bar, '$."3. low"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."3. low"') AS DOUBLE) END AS low, CASE WHEN regexp_full_match(json_extract_string(bar, '$."4. close"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."4. close"') AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(json_extract_string(bar, '$."5. volume"'), '\s*[+-]?\d+\s*')
                THEN TRY_CAST(trim(json_extract_string(bar, '$."5. volume"')) AS BIGINT) END AS volume,
           date = latest AS is_latest
    FROM v
),
accepted AS (
    SELECT * FROM entries
    WHERE is_latest AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
history AS (
    SELECT symbol, date,
           arg_max(open, (requested_at, response_id)) AS open, arg_max(high, (requested_at, response_id)) AS high,
           arg_max(low, (requested_at, response_id)) AS low, arg_max(close, (requested_at, response_id)) AS close,
           arg_max(volume, (requested_at, response_id)) AS volume, count(*) AS n_responses
    FROM entries WHERE close IS NOT NULL GROUP BY ALL
)
SELECT 'quotes' AS feed, response_id AS record_id, body AS details
FROM quote_responses WHERE response_id NOT IN (SELECT response_id FROM accepted)
UNION ALL
SELECT * FROM (WITH r AS (SELECT response_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS d FROM news_responses),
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
SELECT 'news' AS feed, response_id AS record_id, body AS details
FROM news_responses
WHERE response_id NOT IN (SELECT response_id FROM a) OR response_id IN (SELECT response_id FROM bad))
UNION ALL
SELECT feed, record_id, details FROM (WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) * FROM post_listings),
tracked AS (SELECT * FROM l WHERE subreddit IN ('stocks', 'wallstreetbets')),
failed AS (SELECT DISTINCT fetch_id FROM tracked WHERE fetch_error IS NOT NULL)
SELECT 'posts' AS feed, fetch_id AS record_id,
       COALESCE(max(fetch_error) FILTER (WHERE subreddit = 'stocks'), max(fetch_error) FILTER (WHERE subreddit = 'wallstreetbets')) AS details
FROM tracked WHERE fetch_error IS NOT NULL GROUP BY fetch_id)
