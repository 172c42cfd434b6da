-- Rows of the forum ingest: first five posts per tracked community of each complete fetch.
WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) * FROM post_listings),
tracked AS (SELECT * FROM l WHERE subreddit IN ('stocks', 'wallstreetbets')),
failed AS (SELECT DISTINCT fetch_id FROM tracked WHERE fetch_error IS NOT NULL)
SELECT fetch_id, subreddit, rank, title, score, url, created_utc
FROM tracked WHERE rank BETWEEN 1 AND 5 AND fetch_error IS NULL AND fetch_id NOT IN (SELECT fetch_id FROM failed)
