-- One reject per fetch with a failed tracked community (reason wording is free, so it is not compared).
WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) * FROM post_listings),
tracked AS (SELECT * FROM l WHERE subreddit IN ('stocks', 'wallstreetbets')),
failed AS (SELECT DISTINCT fetch_id FROM tracked WHERE fetch_error IS NOT NULL)
SELECT 'posts' AS feed, fetch_id AS record_id,
       COALESCE(max(fetch_error) FILTER (WHERE subreddit = 'stocks'), max(fetch_error) FILTER (WHERE subreddit = 'wallstreetbets')) AS details
FROM tracked WHERE fetch_error IS NOT NULL GROUP BY fetch_id
