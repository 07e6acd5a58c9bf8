-- The ten newest predictions, position 1 the newest.
SELECT CAST(row_number() OVER (ORDER BY CAST(scored_at AS TIMESTAMP) DESC, review_id DESC,
                                        product_id DESC, user_id DESC, text DESC,
                                        predicted_label DESC, scored_at DESC) AS INTEGER) AS position,
       review_id, product_id, user_id, score, text, real_label, predicted_label, scored_at
FROM scored_reviews
ORDER BY position
LIMIT 10
