-- Tokens split at every single whitespace character (trailing empty tokens
-- dropped, as Java's String.split does), then the model's stop words removed.
WITH stop AS (SELECT DISTINCT lower(word) AS word FROM word_lists WHERE list_name = 'model'),
t AS (
  SELECT row_number() OVER () AS rn, review_id, split, lower(clean_text) AS text,
         regexp_replace(lower(clean_text), '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM labeled_splits WHERE clean_text IS NOT NULL
),
w AS (
  SELECT rn, review_id, split,
         CASE WHEN text = '' THEN ['']
              WHEN trimmed = '' THEN []::VARCHAR[]
              ELSE string_split_regex(trimmed, '[ \t\n\x0B\f\r]') END AS words
  FROM t
),
tok AS (SELECT rn, unnest(words) AS tok, unnest(range(1, len(words) + 1)) AS pos FROM w),
kept AS (
  SELECT rn, list(tok ORDER BY pos) AS filtered
  FROM tok WHERE lower(tok) NOT IN (SELECT word FROM stop)
  GROUP BY rn
)
SELECT w.review_id, w.split, w.words, coalesce(kept.filtered, []::VARCHAR[]) AS filtered
FROM w LEFT JOIN kept USING (rn)
