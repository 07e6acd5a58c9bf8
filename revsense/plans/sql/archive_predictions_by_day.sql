-- The prediction store with typed scoring times and a day column.
SELECT review_id, product_id, user_id, score, text, real_label, predicted_label,
       CAST(scored_at AS TIMESTAMP) AS scored_at, CAST(CAST(scored_at AS TIMESTAMP) AS DATE) AS day
FROM scored_reviews
