-- Last message per exact non-blank headline by (timestamp, partition, offset), with its write count.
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
nb AS (SELECT * FROM h WHERE headline IS NOT NULL AND NOT regexp_full_match(headline, '\s*'))
SELECT headline, arg_max(source, ("timestamp", "partition", "offset")) AS source,
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
       max("timestamp") AS "timestamp", count(*) AS writes
FROM nb GROUP BY headline
