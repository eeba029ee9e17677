-- uses: loaded_feeds, fact_ratings
SELECT * FROM fact_ratings
