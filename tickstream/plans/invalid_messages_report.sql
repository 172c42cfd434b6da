-- Per topic: messages by validity class (null, empty, bad UTF-8, not JSON, not an object, object).
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
    FROM feed_log
),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d FROM m),
c AS (
    SELECT topic,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN octet_length(value) = 0 THEN 'empty_value'
                WHEN txt IS NULL THEN 'bad_utf8'
                WHEN NOT json_valid(txt) THEN 'not_json'
                WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'not_object'
                ELSE 'objects' END AS class
    FROM m
)
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE class = 'null_value') AS null_value, count(*) FILTER (WHERE class = 'empty_value') AS empty_value,
       count(*) FILTER (WHERE class = 'bad_utf8') AS bad_utf8, count(*) FILTER (WHERE class = 'not_json') AS not_json,
       count(*) FILTER (WHERE class = 'not_object') AS not_object, count(*) FILTER (WHERE class = 'objects') AS objects
FROM c GROUP BY 1
