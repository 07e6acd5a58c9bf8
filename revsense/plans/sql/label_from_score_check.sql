-- Stored label against the label the star rating implies.
WITH t AS (
  SELECT split,
         CASE WHEN score < 3 THEN 0.0 WHEN score = 3 THEN 1.0 ELSE 2.0 END::DOUBLE AS expected,
         CASE WHEN regexp_full_match(trim(label), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
              THEN TRY_CAST(trim(label) AS DOUBLE) END AS stored
  FROM labeled_splits
)
SELECT split, expected,
       CASE WHEN stored IS NULL THEN 'unreadable' WHEN stored = expected THEN 'match' ELSE 'mismatch' END AS outcome,
       count(*) AS rows
FROM t GROUP BY 1, 2, 3
