-- The twenty most frequent words of each class in the train split.
WITH t AS (
  SELECT clean_text,
         CASE WHEN regexp_full_match(trim(label), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
              THEN TRY_CAST(trim(label) AS DOUBLE) END AS label
  FROM labeled_splits WHERE split = 'train'
), w AS (
  SELECT label, unnest(string_split_regex(coalesce(clean_text, ''), ' +')) AS word
  FROM t WHERE label IN (0, 1, 2) AND NOT isnan(label)
), c AS (SELECT label, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
             word, occurrences FROM c)
SELECT * FROM r WHERE rank <= 20
