-- Per topic partition: distinct offsets, offset range, gaps and time range.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM m GROUP BY 1, 2
