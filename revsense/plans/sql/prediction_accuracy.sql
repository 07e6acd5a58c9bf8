-- Accuracy of stored predictions against message labels.
SELECT count(*) AS rows,
       CAST(count_if(predicted_label = real_label) AS BIGINT) AS correct,
       count_if(predicted_label = real_label) / NULLIF(count(*), 0) AS accuracy
FROM scored_reviews
WHERE real_label IN ('negative', 'neutral', 'positive')
