-- Consecutive merged bars of a symbol five or more calendar days apart.
WITH history AS (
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
SELECT * FROM history
),
w AS (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date FROM history)
SELECT symbol, prev_date, date, CAST(TRY_CAST(date AS DATE) - TRY_CAST(prev_date AS DATE) AS INTEGER) AS gap_days
FROM w WHERE prev_date IS NOT NULL AND TRY_CAST(date AS DATE) - TRY_CAST(prev_date AS DATE) >= 5
