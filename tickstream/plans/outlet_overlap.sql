-- Exact counts of the headlines that two outlets of a month shared, and that either of them ran.
WITH j AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))::JSON) = 'OBJECT' THEN TRY(decode(value))::JSON END AS d
    FROM feed_log
),
h AS (
    SELECT "partition", "offset", "timestamp",
           COALESCE(CASE WHEN json_type(d, '$.headline') = 'VARCHAR' THEN json_extract_string(d, '$.headline') END,
                    CASE WHEN json_type(d, '$.title') = 'VARCHAR' THEN json_extract_string(d, '$.title') END) AS headline,
           CASE WHEN json_type(d, '$.source') = 'VARCHAR' THEN json_extract_string(d, '$.source') END AS source
    FROM j WHERE topic = 'stock_news'
),
run AS (
    SELECT DISTINCT strftime(timezone('UTC', "timestamp"), '%Y-%m') AS month, source, headline
    FROM h WHERE source IS NOT NULL AND headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*')
),
counts AS (SELECT month, source, count(*) AS n FROM run GROUP BY ALL),
shared AS (
    SELECT a.month, a.source AS source_a, b.source AS source_b, count(*) AS n
    FROM run a JOIN run b ON a.month = b.month AND a.headline = b.headline AND a.source < b.source GROUP BY ALL
)
SELECT a.month, a.source AS source_a, b.source AS source_b, coalesce(s.n, 0) AS shared, a.n + b.n - coalesce(s.n, 0) AS total
FROM counts a JOIN counts b ON a.month = b.month AND a.source < b.source
LEFT JOIN shared s ON s.month = a.month AND s.source_a = a.source AND s.source_b = b.source
