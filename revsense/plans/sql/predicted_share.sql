-- Class shares overall (three classes) and for one product (every label present).
WITH overall AS (
  SELECT 'all' AS scope, label, count(predicted_label) AS count
  FROM (VALUES ('negative'), ('neutral'), ('positive')) AS classes(label)
  LEFT JOIN scored_reviews ON predicted_label = label
  GROUP BY 2
), product AS (
  SELECT 'product' AS scope, predicted_label AS label, count(*) AS count
  FROM scored_reviews
  WHERE product_id = 'B00KZ7QH3M'
  GROUP BY 2
), both_scopes AS (
  SELECT * FROM overall UNION ALL SELECT * FROM product
)
SELECT scope, label, count,
       count / NULLIF(sum(count) OVER (PARTITION BY scope), 0) AS share
FROM both_scopes
