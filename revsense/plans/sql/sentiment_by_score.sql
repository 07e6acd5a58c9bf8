-- Star rating against predicted label.
SELECT score, predicted_label, count(*) AS count
FROM scored_reviews
GROUP BY 1, 2
