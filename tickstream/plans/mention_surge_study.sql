-- Mean return above the market on the bars around a surge of forum mentions.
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
daily AS (SELECT * FROM mentions WHERE day IS NOT NULL),
surges AS (
    SELECT symbol, day FROM daily d
    WHERE posts >= 3 AND day >= (SELECT min(day) FROM daily) + 28
      AND posts > 3 * COALESCE((SELECT sum(b.posts) FROM daily b WHERE b.symbol = d.symbol AND b.day BETWEEN d.day - 28 AND d.day - 1), 0) / 28
),
bars AS (
    SELECT symbol, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS day,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS place, ret - avg(ret) OVER (PARTITION BY date) AS excess
    FROM returns
),
events AS (
    SELECT DISTINCT symbol, bar FROM (
        SELECT s.symbol, s.day, min(place) AS bar FROM surges s JOIN bars b ON b.symbol = s.symbol AND b.day BETWEEN s.day AND s.day + 7 GROUP BY ALL
    )
),
means AS (
    SELECT CAST(place - bar AS INT) AS "offset", count(*) AS events, avg(excess) AS excess
    FROM events JOIN bars USING (symbol) WHERE place - bar BETWEEN -5 AND 10 AND excess IS NOT NULL GROUP BY 1
)
SELECT *, sum(excess) OVER (ORDER BY "offset") AS cumulative FROM means
