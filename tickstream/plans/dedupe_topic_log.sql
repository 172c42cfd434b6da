-- One row per distinct (topic, partition, offset) of the landed log.
SELECT DISTINCT ON (topic, "partition", "offset") "key", value, topic, "partition", "offset", "timestamp" FROM feed_log
