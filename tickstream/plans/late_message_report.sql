-- Messages whose time is before the greatest time at a lower offset of the same topic partition.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
w AS (
    SELECT topic, "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM m
)
SELECT topic, "partition", "offset", "timestamp", high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE "timestamp" < high_water
