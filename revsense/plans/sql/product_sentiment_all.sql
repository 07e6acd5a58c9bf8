-- Per product: total, the three class counts, positive and negative shares.
SELECT product_id, count(*) AS total,
       CAST(count_if(predicted_label = 'positive') AS BIGINT) AS positive,
       CAST(count_if(predicted_label = 'neutral') AS BIGINT) AS neutral,
       CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative,
       count_if(predicted_label = 'positive') / count(*) AS positive_share,
       count_if(predicted_label = 'negative') / count(*) AS negative_share
FROM scored_reviews
GROUP BY product_id
