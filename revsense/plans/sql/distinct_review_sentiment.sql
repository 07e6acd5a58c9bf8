-- Totals counting each distinct stored version of a review once.
WITH versions AS (
  SELECT DISTINCT review_id, product_id, user_id, score, text, real_label, predicted_label
  FROM scored_reviews WHERE review_id <> ''
)
SELECT count(*) AS reviews,
       CAST(count_if(predicted_label = 'positive') AS BIGINT) AS positive,
       CAST(count_if(predicted_label = 'neutral') AS BIGINT) AS neutral,
       CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative
FROM versions
