-- Whether each distinct message's bytes are valid UTF-8 (NULL for a NULL value).
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) IS NOT NULL END AS valid_utf8
FROM feed_log
