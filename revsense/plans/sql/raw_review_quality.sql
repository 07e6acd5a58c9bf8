-- Missing values per column, blank texts, repeated rows and rule breaks.
WITH t AS (
  SELECT count(*) AS rows,
    count_if(review_id IS NULL) AS missing_review_id,
    count_if(product_id IS NULL OR product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_product_id,
    count_if(user_id IS NULL OR user_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_user_id,
    count_if(score IS NULL) AS missing_score,
    count_if(summary IS NULL OR summary IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_summary,
    count_if(text IS NULL OR text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_text,
    count_if(text IS NOT NULL AND text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
             AND regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS blank_text,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM food_reviews)) AS repeated_rows,
    count_if(score IS NOT NULL AND (score < 1 OR score > 5)) AS score_out_of_range,
    count_if(helpful_yes > helpful_total) AS helpful_inconsistent
  FROM food_reviews
)
SELECT c AS check, CAST(v AS BIGINT) AS rows
FROM (UNPIVOT t ON rows, missing_review_id, missing_product_id, missing_user_id, missing_score,
      missing_summary, missing_text, blank_text, repeated_rows, score_out_of_range,
      helpful_inconsistent INTO NAME c VALUE v)
