WITH stores AS (
    SELECT 'food_reviews' AS store, coalesce(user_id = 'A1ZQ8VX3NE7KTB', false) AS gone, true AS leaves FROM food_reviews
    UNION ALL
    SELECT 'labeled_splits', coalesce(user_id = 'A1ZQ8VX3NE7KTB', false), true FROM labeled_splits
    UNION ALL
    SELECT 'scored_reviews', coalesce(user_id = 'A1ZQ8VX3NE7KTB', false), true FROM scored_reviews
    UNION ALL
    SELECT 'review_messages',
           coalesce(regexp_matches(payload, '(^|[^A-Za-z0-9])A1ZQ8VX3NE7KTB([^A-Za-z0-9]|$)'), false), false
    FROM review_messages)
SELECT store, count(*) AS rows_before, count(*) FILTER (gone) AS erased,
       count(*) FILTER (NOT (gone AND leaves)) AS rows_after
FROM stores GROUP BY store
