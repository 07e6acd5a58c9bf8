-- One row: all predictions and the three class counts.
SELECT count(*) AS total,
       CAST(count_if(predicted_label = 'positive') AS BIGINT) AS positive,
       CAST(count_if(predicted_label = 'neutral') AS BIGINT) AS neutral,
       CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative
FROM scored_reviews
