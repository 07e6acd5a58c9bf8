-- Predictions per product and predicted label, for every product.
SELECT product_id, predicted_label AS label, count(*) AS count
FROM scored_reviews
GROUP BY 1, 2
