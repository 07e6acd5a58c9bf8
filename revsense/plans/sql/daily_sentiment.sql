-- Predictions per scoring day and predicted label.
SELECT substr(scored_at, 1, 10) AS date, predicted_label AS label, count(*) AS count
FROM scored_reviews
GROUP BY 1, 2
