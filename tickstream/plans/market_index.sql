-- Return and level of an index of the fifty symbols with the greatest turnover of the month before.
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
turnover AS (
    SELECT date[1:7] AS month, symbol, sum(close * volume) AS turnover FROM history WHERE close > 0 AND volume > 0 GROUP BY ALL
),
members AS (SELECT * FROM turnover QUALIFY row_number() OVER (PARTITION BY month ORDER BY turnover DESC, symbol) <= 50),
daily AS (
    SELECT r.date, count(*) AS members, sum(turnover * ret) / sum(turnover) AS ret
    FROM returns r JOIN members m ON m.symbol = r.symbol AND m.month = (SELECT max(t.month) FROM turnover t WHERE t.month < r.date[1:7])
    WHERE ret IS NOT NULL GROUP BY r.date
)
SELECT date, members, ret, 100 * product(1 + ret) OVER (ORDER BY date) AS level FROM daily
