-- Each symbol's daily headline sentiment with the return of its next bar strictly after the day.
WITH daily AS (
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_news'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
),
h AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source,
           CASE WHEN json_type(d, '$.published_at') = 'VARCHAR' THEN json_extract_string(d, '$.published_at') END AS published_at
    FROM j
),
nb AS (SELECT * FROM h WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*')),
lex AS (
    SELECT list(term) FILTER (WHERE polarity = 'positive') AS pos, list(term) FILTER (WHERE polarity = 'negative') AS neg
    FROM sentiment_lexicon
),
labelled AS (
    SELECT nb.*,
           len(list_filter(regexp_extract_all(lower(headline), '[a-z]+'), lambda t: list_contains(lex.pos, t))) AS positives,
           len(list_filter(regexp_extract_all(lower(headline), '[a-z]+'), lambda t: list_contains(lex.neg, t))) AS negatives
    FROM nb, lex
),
scored AS (SELECT *, CASE WHEN positives >= negatives THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment FROM labelled),
named AS (SELECT unnest(list_distinct(regexp_extract_all(headline, '\(([A-Z]{1,5})\)', 1))) AS symbol, * FROM scored)
SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive, count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative
FROM named GROUP BY 1, 2
),
returns AS (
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
),
w AS (
    SELECT symbol, date, close, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM history
)
SELECT symbol, date, prev_date, close, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
FROM w WHERE prev_date IS NOT NULL
),
nxt AS (
    SELECT d.*, r.date AS next_date, r.ret AS next_ret,
           row_number() OVER (PARTITION BY d.symbol, d.day ORDER BY r.date) AS k
    FROM daily d JOIN returns r ON r.symbol = d.symbol AND r.date > strftime(d.day, '%Y-%m-%d')
    WHERE regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}')
)
SELECT symbol, day, messages, positive, negative, next_date, next_ret FROM nxt WHERE k = 1
