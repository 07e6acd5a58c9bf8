-- Distinct corpus words after stop-word removal, with lemma and count.
WITH src AS (SELECT text FROM food_reviews),
nouns AS (SELECT DISTINCT word FROM lexicon WHERE kind = 'noun'),
exc AS (SELECT word, lemma FROM lexicon WHERE kind = 'exception'),
stop AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'cleaning'),
docs AS (
  SELECT row_number() OVER () AS rn, *,
         regexp_extract_all(lower(regexp_replace(regexp_replace(coalesce(text, ''),
             '<[^>\n]*>', '', 'g'), '[^a-zA-Z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g')), '[a-z]+') AS words
  FROM src
),
toks AS (
  SELECT rn, unnest(words) AS w, unnest(range(1, len(words) + 1)) AS pos FROM docs
),
kept AS (SELECT * FROM toks WHERE w NOT IN (SELECT word FROM stop)),
vocab AS (SELECT DISTINCT w FROM kept),
cands AS (
  SELECT v.w,
         unnest(CASE WHEN e.lemma IS NOT NULL THEN [v.w, e.lemma] ELSE [v.w,
           CASE WHEN suffix(v.w, 's') THEN left(v.w, length(v.w) - 1) END,
           CASE WHEN suffix(v.w, 'ses') THEN left(v.w, length(v.w) - 3) || 's' END,
           CASE WHEN suffix(v.w, 'ves') THEN left(v.w, length(v.w) - 3) || 'f' END,
           CASE WHEN suffix(v.w, 'xes') THEN left(v.w, length(v.w) - 3) || 'x' END,
           CASE WHEN suffix(v.w, 'zes') THEN left(v.w, length(v.w) - 3) || 'z' END,
           CASE WHEN suffix(v.w, 'ches') THEN left(v.w, length(v.w) - 4) || 'ch' END,
           CASE WHEN suffix(v.w, 'shes') THEN left(v.w, length(v.w) - 4) || 'sh' END,
           CASE WHEN suffix(v.w, 'men') THEN left(v.w, length(v.w) - 3) || 'man' END,
           CASE WHEN suffix(v.w, 'ies') THEN left(v.w, length(v.w) - 3) || 'y' END] END) AS cand,
         unnest(range(1, 11)) AS i
  FROM vocab v LEFT JOIN exc e ON e.word = v.w
),
lemmas AS (
  SELECT w, arg_min(cand, length(cand) * 100 + i) AS lemma
  FROM cands JOIN nouns ON nouns.word = cands.cand
  GROUP BY w
),
cleaned AS (
  SELECT d.rn, coalesce(string_agg(coalesce(l.lemma, k.w), ' ' ORDER BY k.pos), '') AS clean_text
  FROM docs d LEFT JOIN kept k ON k.rn = d.rn LEFT JOIN lemmas l ON l.w = k.w
  GROUP BY d.rn
)
SELECT k.w AS word, coalesce(l.lemma, k.w) AS lemma, count(*) AS occurrences
FROM kept k LEFT JOIN lemmas l ON l.w = k.w
GROUP BY k.w, l.lemma
