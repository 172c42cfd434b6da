-- Messages landed more than once, with their number of copies.
SELECT topic, "partition", "offset", count(*) AS copies FROM feed_log GROUP BY 1, 2, 3 HAVING count(*) > 1
