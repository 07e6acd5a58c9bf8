-- Reader votes per sentiment label of complete reviews.
WITH kept AS (
  SELECT CASE WHEN score < 3 THEN 0.0 WHEN score = 3 THEN 1.0 ELSE 2.0 END::DOUBLE AS label,
         helpful_total > 0 AND helpful_yes <= helpful_total AS valid, helpful_yes, helpful_total
  FROM food_reviews
  WHERE review_id IS NOT NULL AND score IS NOT NULL
    AND product_id IS NOT NULL AND product_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND user_id IS NOT NULL AND user_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND summary IS NOT NULL AND summary NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND text IS NOT NULL AND text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), agg AS (
  SELECT label, count(*) AS rows, CAST(count_if(valid) AS BIGINT) AS voted,
         CAST(sum(CASE WHEN valid THEN helpful_yes END) AS BIGINT) AS helpful_yes,
         CAST(sum(CASE WHEN valid THEN helpful_total END) AS BIGINT) AS helpful_total
  FROM kept GROUP BY label
)
SELECT *, CASE WHEN helpful_total > 0 THEN helpful_yes / helpful_total END AS helpful_ratio FROM agg
