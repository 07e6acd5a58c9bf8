-- Rows per split and keep/drop reason.
WITH t AS (
  SELECT split, clean_text,
         CASE WHEN regexp_full_match(trim(label), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
              THEN TRY_CAST(trim(label) AS DOUBLE) END AS v
  FROM labeled_splits
)
SELECT split,
       CASE WHEN clean_text IS NULL THEN 'null_text'
            WHEN v IS NULL THEN 'bad_label'
            WHEN clean_text = '' THEN 'empty_text'
            WHEN isnan(v) OR v NOT IN (0, 1, 2) THEN 'label_out_of_range'
            ELSE 'kept' END AS reason,
       count(*) AS rows
FROM t GROUP BY 1, 2
