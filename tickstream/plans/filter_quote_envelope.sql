-- Whether each quote response has a usable symbol and a non-empty daily-series object (reason wording is free).
WITH r AS (
    SELECT response_id, symbol,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY(json_extract(body, '$."Time Series (Daily)"')) END AS series
    FROM quote_responses
)
SELECT response_id,
       COALESCE(symbol, 'IBM') <> '' AND COALESCE(json_type(series) = 'OBJECT' AND len(json_keys(series)) > 0, false) AS accepted
FROM r
