-- Rows loaded, complete, and the split sizes for the complete rows.
WITH c AS (
  SELECT count(*) AS loaded,
         CAST(count_if(review_id IS NOT NULL AND score IS NOT NULL
    AND product_id IS NOT NULL AND product_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND user_id IS NOT NULL AND user_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND summary IS NOT NULL AND summary NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND text IS NOT NULL AND text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS complete
  FROM food_reviews
), s AS (
  SELECT loaded, complete, CAST(ceil(complete / 5) AS BIGINT) AS holdout FROM c
)
SELECT 'loaded' AS stage, loaded AS rows FROM s
UNION ALL SELECT 'complete', complete FROM s
UNION ALL SELECT 'train', complete - holdout FROM s
UNION ALL SELECT 'val', holdout - CAST(ceil(holdout / 2) AS BIGINT) FROM s
UNION ALL SELECT 'test', CAST(ceil(holdout / 2) AS BIGINT) FROM s
