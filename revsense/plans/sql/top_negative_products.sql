-- The ten products with the most negative predictions.
WITH counts AS (
  SELECT product_id,
         CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative,
         count(*) AS total
  FROM scored_reviews
  WHERE product_id <> ''
  GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY negative DESC, product_id) AS INTEGER) AS rank,
       product_id, negative, total
FROM counts
WHERE negative > 0
ORDER BY negative DESC, product_id
LIMIT 10
