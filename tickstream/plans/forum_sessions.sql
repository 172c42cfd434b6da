-- Sessions per community: a gap of more than thirty minutes between messages starts a new one.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
p AS (SELECT "timestamp", CASE WHEN json_type(d, '$.subreddit') = 'VARCHAR' THEN json_extract_string(d, '$.subreddit') END AS subreddit FROM j WHERE topic = 'stock_reddit'),
g AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY subreddit ORDER BY "timestamp") <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS starts
    FROM p WHERE subreddit IS NOT NULL
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY subreddit ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT subreddit, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY subreddit, sid
