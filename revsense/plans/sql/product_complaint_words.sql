WITH reviews AS (
    SELECT row_number() OVER () AS review, product_id, text,
           predicted_label IS NOT DISTINCT FROM 'negative' AS complaint
    FROM scored_reviews WHERE product_id <> ''),
totals AS (
    SELECT product_id, count(*) FILTER (complaint) AS bad, count(*) FILTER (NOT complaint) AS rest
    FROM reviews GROUP BY product_id),
held AS (
    SELECT DISTINCT review, product_id, complaint, unnest(string_split_regex(text, ' +')) AS word FROM reviews),
counts AS (
    SELECT product_id, word, count(*) FILTER (complaint) AS complaints, count(*) FILTER (NOT complaint) AS others
    FROM held WHERE word <> '' GROUP BY product_id, word),
leads AS (
    SELECT *, complaints * greatest(rest, 1) - others * bad AS lead
    FROM counts JOIN totals USING (product_id) WHERE complaints > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY lead DESC, complaints DESC, word) AS rank
    FROM leads WHERE lead > 0)
SELECT product_id, CAST(rank AS INTEGER) AS rank, word, complaints, others,
       complaints / bad - CASE WHEN rest = 0 THEN 0 ELSE others / rest END AS excess
FROM ranked WHERE rank <= 10
