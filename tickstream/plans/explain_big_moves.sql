-- The ten greatest price moves of each date with the news and forum posts since the bar before.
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
history AS (
    SELECT symbol, date,
           arg_max(open, (requested_at, response_id)) AS open, arg_max(high, (requested_at, response_id)) AS high,
           arg_max(low, (requested_at, response_id)) AS low, arg_max(close, (requested_at, response_id)) AS close,
           arg_max(volume, (requested_at, response_id)) AS volume, count(*) AS n_responses
    FROM entries WHERE close IS NOT NULL GROUP BY ALL
),
w AS (
    SELECT symbol, date, close, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM history
),
returns AS (SELECT symbol, date, prev_date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
FROM w WHERE prev_date IS NOT NULL),
posts_told AS (SELECT * FROM post_listings WHERE post_id IS NOT NULL AND title IS NOT NULL),
firsts AS (SELECT post_id, min(created_utc) AS created_utc FROM posts_told GROUP BY 1),
posts_naming AS (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(title, '\$([A-Z]{1,5})(?:[^A-Za-z0-9]|$)', 1)) AS symbol FROM posts_told
),
mentions AS (
SELECT symbol, CAST(to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT post_id) AS posts
FROM posts_naming JOIN firsts USING (post_id) GROUP BY 1, 2
),
messages AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_news'
),
parsed AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM messages
),
headlines AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source,
           CASE WHEN json_type(d, '$.published_at') = 'VARCHAR' THEN json_extract_string(d, '$.published_at') END AS published_at
    FROM parsed
),
not_blank AS (SELECT * FROM headlines WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*')),
named AS (
    SELECT unnest(list_distinct(regexp_extract_all(headline, '\(([A-Z]{1,5})\)', 1))) AS symbol,
           CAST(timezone('UTC', "timestamp") AS DATE) AS day, headline
    FROM not_blank
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS until,
           CASE WHEN regexp_full_match(prev_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(prev_date AS DATE) END AS since
    FROM returns WHERE ret IS NOT NULL
),
moves AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY abs(ret) DESC, symbol) AS rank FROM dated WHERE until - since <= 4 QUALIFY rank <= 10
),
texts AS (
    SELECT date, m.symbol, headline, count(*) AS n FROM moves m JOIN named t ON t.symbol = m.symbol AND t.day > since AND t.day <= until GROUP BY ALL
),
news AS (SELECT date, symbol, sum(n) AS headlines, first(headline ORDER BY n DESC, headline) AS top_headline FROM texts GROUP BY ALL),
told AS (SELECT date, m.symbol, sum(posts) AS posts FROM moves m JOIN mentions p ON p.symbol = m.symbol AND p.day > since AND p.day <= until GROUP BY ALL)
SELECT date, CAST(rank AS INT) AS rank, symbol, ret, CAST(COALESCE(headlines, 0) AS BIGINT) AS headlines, top_headline, CAST(COALESCE(posts, 0) AS BIGINT) AS posts
FROM moves LEFT JOIN news USING (date, symbol) LEFT JOIN told USING (date, symbol)
