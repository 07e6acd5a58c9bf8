-- Per reviewer: predictions per class and disagreement with the message label.
WITH c AS (
  SELECT user_id, count(*) AS rows,
         CAST(count_if(predicted_label = 'positive') AS BIGINT) AS positive,
         CAST(count_if(predicted_label = 'neutral') AS BIGINT) AS neutral,
         CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative,
         CAST(count_if(real_label IN ('negative', 'neutral', 'positive')) AS BIGINT) AS labelled,
         CAST(count_if(real_label IN ('negative', 'neutral', 'positive')
                       AND predicted_label <> real_label) AS BIGINT) AS disagree
  FROM scored_reviews GROUP BY user_id
)
SELECT *, CASE WHEN labelled > 0 THEN disagree / labelled END AS disagree_share FROM c
