-- Every version of each daily bar and the period in which it was the newest one.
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
counted AS (
    SELECT *, struct_pack(o := open, h := high, l := low, c := close, v := volume) AS bar FROM entries WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date, requested_at ORDER BY response_id DESC) = 1
),
compared AS (
    SELECT *, lag(bar) OVER w AS before, row_number() OVER w AS n FROM counted WINDOW w AS (PARTITION BY symbol, date ORDER BY requested_at)
)
SELECT symbol, date, row_number() OVER w AS version, open, high, low, close, volume,
       requested_at AS valid_from, lead(requested_at) OVER w AS valid_to
FROM compared WHERE n = 1 OR bar IS DISTINCT FROM before WINDOW w AS (PARTITION BY symbol, date ORDER BY requested_at)
