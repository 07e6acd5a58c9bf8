-- Accuracy per scoring day.
SELECT substr(scored_at, 1, 10) AS date, count(*) AS rows,
       CAST(count_if(predicted_label = real_label) AS BIGINT) AS correct,
       count_if(predicted_label = real_label) / count(*) AS accuracy
FROM scored_reviews
WHERE real_label IN ('negative', 'neutral', 'positive')
GROUP BY 1
