-- The live feed's ten cards.
WITH latest AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(scored_at AS TIMESTAMP) DESC, review_id DESC,
                                          product_id DESC, user_id DESC, text DESC,
                                          predicted_label DESC, scored_at DESC) AS INTEGER) AS position,
         *
  FROM scored_reviews
)
SELECT position, product_id, upper(predicted_label) AS badge,
       CASE WHEN text IS NULL OR length(text) = 0 THEN '' ELSE substr(text, 1, 150) || '...' END AS preview,
       scored_at
FROM latest
WHERE position <= 10
