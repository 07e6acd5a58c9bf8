-- Per product and scoring week: predicted-positive share against rated-positive share.
WITH c AS (
  SELECT product_id,
         strftime(date_trunc('week', CAST(substr(scored_at, 1, 10) AS DATE)), '%Y-%m-%d') AS week,
         count(*) AS rows,
         CAST(count_if(predicted_label = 'positive') AS BIGINT) AS predicted_positive,
         CAST(count_if(score > 3) AS BIGINT) AS rated_positive
  FROM scored_reviews GROUP BY 1, 2
)
SELECT *, predicted_positive / rows - rated_positive / rows AS drift FROM c
