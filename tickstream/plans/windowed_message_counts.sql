-- Distinct messages per topic in five-minute event-time windows.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m)
SELECT topic, timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp"))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) + INTERVAL 5 MINUTE) AS window_end,
       count(*) AS messages
FROM m GROUP BY 1, 2, 3
