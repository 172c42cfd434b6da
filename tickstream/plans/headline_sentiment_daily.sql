-- Word-list labels of news-topic headlines per UTC day.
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
scored AS (SELECT *, CASE WHEN positives >= negatives THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment FROM labelled)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive, count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') / count(*) AS positive_share
FROM scored GROUP BY 1
