-- Landed quote responses with the number of entries of their daily series (NULL when there is no series object).
WITH r AS (
    SELECT response_id, symbol, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRY(json_extract(body, '$."Time Series (Daily)"')) END AS series
    FROM quote_responses
)
SELECT response_id, symbol, requested_at,
       CASE WHEN json_type(series) = 'OBJECT' THEN len(json_keys(series)) END AS series_days
FROM r
