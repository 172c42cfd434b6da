-- All ranks of both tracked communities' successful listings, landed copies once.
WITH l AS (SELECT DISTINCT ON (fetch_id, subreddit, rank) * FROM post_listings),
tracked AS (SELECT * FROM l WHERE subreddit IN ('stocks', 'wallstreetbets')),
failed AS (SELECT DISTINCT fetch_id FROM tracked WHERE fetch_error IS NOT NULL)
SELECT fetch_id, subreddit, rank, post_id, title, score, url, created_utc FROM tracked WHERE fetch_error IS NULL
