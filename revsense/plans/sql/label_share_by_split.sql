-- Kept rows per split and label, with the percent of the split.
WITH t AS (
  SELECT split, clean_text,
         CASE WHEN regexp_full_match(trim(label), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
              THEN TRY_CAST(trim(label) AS DOUBLE) END AS v
  FROM labeled_splits
), kept AS (
  SELECT split, v AS label FROM t
  WHERE clean_text IS NOT NULL AND clean_text <> '' AND v IN (0, 1, 2) AND NOT isnan(v)
), c AS (SELECT split, label, count(*) AS rows FROM kept GROUP BY 1, 2)
SELECT split, label, rows,
       round_even(100.0 * rows / sum(rows) OVER (PARTITION BY split), 1)::DOUBLE AS percent
FROM c
