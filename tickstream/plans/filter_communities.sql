-- Listing rows of the two tracked communities, as landed.
SELECT * FROM post_listings WHERE subreddit IN ('stocks', 'wallstreetbets')
