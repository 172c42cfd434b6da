-- Word-list labels of non-blank forum-topic titles per community and UTC day.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
lex AS (
    SELECT list(term) FILTER (WHERE polarity = 'positive') AS pos, list(term) FILTER (WHERE polarity = 'negative') AS neg
    FROM sentiment_lexicon
),
p AS (
    SELECT "timestamp", CASE WHEN json_type(d, '$.subreddit') = 'VARCHAR' THEN json_extract_string(d, '$.subreddit') END AS subreddit, CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END AS title FROM j
    WHERE topic = 'stock_reddit'
),
s AS (
    SELECT subreddit, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           len(list_filter(regexp_extract_all(lower(title), '[a-z]+'), lambda t: list_contains(lex.pos, t)))
             >= len(list_filter(regexp_extract_all(lower(title), '[a-z]+'), lambda t: list_contains(lex.neg, t))) AS pos
    FROM p, lex WHERE title IS NOT NULL AND NOT regexp_full_match(title, '\s*')
)
SELECT subreddit, day, count(*) AS messages, count(*) FILTER (WHERE pos) AS positive, count(*) FILTER (WHERE NOT pos) AS negative
FROM s GROUP BY 1, 2
