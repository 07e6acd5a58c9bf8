-- One product's predictions per predicted label.
SELECT predicted_label AS label, count(*) AS count
FROM scored_reviews
WHERE product_id = 'B00KZ7QH3M'
GROUP BY 1
