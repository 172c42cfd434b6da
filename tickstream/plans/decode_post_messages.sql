-- Every distinct forum-topic message decoded to a typed post.
WITH m AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", TRY(decode(value)) AS txt
    FROM feed_log WHERE topic = 'stock_reddit'
),
j AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM m
)
SELECT "partition", "offset", CASE WHEN json_type(d, '$.subreddit') = 'VARCHAR' THEN json_extract_string(d, '$.subreddit') END AS subreddit, CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END AS title, CASE WHEN json_type(d, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(d, '$.score') AS BIGINT) END AS score,
       CASE WHEN json_type(d, '$.url') = 'VARCHAR' THEN json_extract_string(d, '$.url') END AS url, CASE WHEN json_type(d, '$.created_utc') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN json_extract(d, '$.created_utc')::DOUBLE END AS created_utc
FROM j
