-- Running surplus of negative predictions per product; it never falls below 0.
WITH days AS (
    SELECT product_id, left(scored_at, 10) AS day,
           count(*) FILTER (predicted_label = 'negative') - count(*) / 4.0 AS surplus
    FROM scored_reviews WHERE product_id <> '' GROUP BY ALL),
sums AS (
    SELECT *, sum(surplus) OVER (PARTITION BY product_id ORDER BY day) AS total FROM days),
levels AS (
    SELECT product_id, day,
           total - least(0, min(total) OVER (PARTITION BY product_id ORDER BY day)) AS level FROM sums),
alarms AS (
    SELECT product_id, max(level) AS peak, min(day) FILTER (level >= 3) AS alarm_date FROM levels GROUP BY product_id)
SELECT a.product_id, CAST(a.peak AS DOUBLE) AS peak, a.alarm_date,
       (SELECT min(l.day) FROM levels l
        WHERE l.product_id = a.product_id AND l.day <= a.alarm_date
          AND l.day > coalesce((SELECT max(z.day) FROM levels z
                                WHERE z.product_id = a.product_id AND z.day <= a.alarm_date AND z.level = 0), '')) AS turned_date
FROM alarms a
