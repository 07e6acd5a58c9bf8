-- Complete reviews per label, most frequent first.
WITH kept AS (
  SELECT CASE WHEN score < 3 THEN 0.0 WHEN score = 3 THEN 1.0 ELSE 2.0 END::DOUBLE AS label
  FROM food_reviews WHERE review_id IS NOT NULL AND score IS NOT NULL
    AND product_id IS NOT NULL AND product_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND user_id IS NOT NULL AND user_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND summary IS NOT NULL AND summary NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    AND text IS NOT NULL AND text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), counts AS (SELECT label, count(*) AS count FROM kept GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS position, label, count
FROM counts
