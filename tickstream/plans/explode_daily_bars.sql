-- Every daily entry of every quote response whose envelope passes, typed, bad values NULL.
WITH r AS (
    SELECT response_id, COALESCE(symbol, 'IBM') AS symbol, symbol = '' AS empty_symbol,
           TRY(json_extract(body, '$."Time Series (Daily)"')) AS series
    FROM quote_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
ok AS (
    SELECT * FROM r
    WHERE NOT COALESCE(empty_symbol, false) AND json_type(series) = 'OBJECT'
      AND len(json_keys(series)) > 0
),
e AS (
    SELECT response_id, symbol, unnest(json_keys(series)) AS date, series,
           list_max(json_keys(series)) AS latest
    FROM ok
),
v AS (
    SELECT response_id, symbol, date, latest, json_extract(series, '$."' || date || '"') AS bar FROM e
)
SELECT response_id, symbol, date,
       CASE WHEN regexp_full_match(json_extract_string(bar, '$."1. open"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."1. open"') AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(json_extract_string(bar, '$."2. high"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."2. high"') AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(json_extract_string(bar, '$."3. low"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."3. low"') AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(json_extract_string(bar, '$."4. close"'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(json_extract_string(bar, '$."4. close"') AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(json_extract_string(bar, '$."5. volume"'), '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(json_extract_string(bar, '$."5. volume"')) AS BIGINT) END AS volume,
       date = latest AS is_latest
FROM v
