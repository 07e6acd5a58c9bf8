-- Scoring days that have predictions.
SELECT DISTINCT substr(scored_at, 1, 10) AS date FROM scored_reviews
