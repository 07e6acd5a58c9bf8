-- Counts per (true, predicted) label pair.
SELECT real_label, predicted_label, count(*) AS count
FROM scored_reviews
GROUP BY 1, 2
