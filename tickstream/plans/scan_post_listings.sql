-- Forum listings as landed.
SELECT * FROM post_listings
