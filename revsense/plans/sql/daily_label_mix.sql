-- Per day and class: rows truly of the class and rows predicted as it.
WITH days AS (SELECT DISTINCT substr(scored_at, 1, 10) AS date FROM scored_reviews),
labels AS (SELECT unnest(['negative', 'neutral', 'positive']) AS label)
SELECT d.date, l.label,
       (SELECT count(*) FROM scored_reviews s
        WHERE substr(s.scored_at, 1, 10) = d.date AND s.real_label = l.label) AS real,
       (SELECT count(*) FROM scored_reviews s
        WHERE substr(s.scored_at, 1, 10) = d.date AND s.predicted_label = l.label) AS predicted
FROM days d, labels l
