-- Last bar message close per (symbol, date) next to the merged history close.
WITH bars AS (
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_prices'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
)
SELECT "partition", "offset", "timestamp",
       CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END AS symbol, CASE WHEN json_type(d, '$.date') = 'VARCHAR' THEN json_extract_string(d, '$.date') END AS date,
       CASE WHEN json_type(d, '$.open') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.open')::DOUBLE END AS open, CASE WHEN json_type(d, '$.high') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.high')::DOUBLE END AS high, CASE WHEN json_type(d, '$.low') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.low')::DOUBLE END AS low, CASE WHEN json_type(d, '$.close') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.close')::DOUBLE END AS close,
       CASE WHEN json_type(d, '$.volume') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(d, '$.volume') AS BIGINT) END AS volume
FROM j
),
stream AS (
    SELECT symbol, date, arg_max(close, ("timestamp", "partition", "offset")) AS stream_close, count(*) AS messages
    FROM bars WHERE symbol IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2
),
history AS (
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
)
SELECT s.symbol, s.date, stream_close, h.close AS history_close,
       CASE WHEN h.close <> 0 THEN stream_close / h.close - 1 END AS rel_diff, messages
FROM stream s JOIN history h USING (symbol, date)
