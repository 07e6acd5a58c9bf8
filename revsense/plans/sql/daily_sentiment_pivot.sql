-- One row per scoring day with the three class counts side by side.
SELECT substr(scored_at, 1, 10) AS date,
       CAST(count_if(predicted_label = 'positive') AS BIGINT) AS positive,
       CAST(count_if(predicted_label = 'neutral') AS BIGINT) AS neutral,
       CAST(count_if(predicted_label = 'negative') AS BIGINT) AS negative
FROM scored_reviews
GROUP BY 1
