-- Rating count and mean stars per business over non-null stars.
SELECT business_id, count(*)::BIGINT AS n_ratings, avg(stars) AS avg_rating
FROM ratings WHERE stars IS NOT NULL GROUP BY business_id
