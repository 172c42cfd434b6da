-- Every distinct message of every topic, with its envelope.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM feed_log
