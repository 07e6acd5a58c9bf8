-- Predictions per product, scoring day and label.
SELECT product_id, substr(scored_at, 1, 10) AS date, predicted_label AS label, count(*) AS count
FROM scored_reviews
GROUP BY 1, 2, 3
