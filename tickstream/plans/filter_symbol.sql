-- The request-symbol rule: NULL becomes IBM, the empty string is refused, anything else is kept exactly.
SELECT response_id, symbol AS requested, COALESCE(symbol, 'IBM') AS symbol, length(COALESCE(symbol, 'IBM')) >= 1 AS accepted
FROM quote_responses
