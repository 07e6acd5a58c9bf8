-- Reviews stored two or more times.
SELECT review_id, count(*) AS copies,
       arg_min(scored_at, CAST(scored_at AS TIMESTAMP)) AS first_scored_at,
       arg_max(scored_at, CAST(scored_at AS TIMESTAMP)) AS last_scored_at,
       count(DISTINCT predicted_label) > 1 AS labels_differ
FROM scored_reviews
WHERE review_id <> ''
GROUP BY review_id
HAVING count(*) >= 2
