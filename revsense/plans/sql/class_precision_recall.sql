-- Precision, recall and F1 per class.
WITH labelled AS (
  SELECT * FROM scored_reviews WHERE real_label IN ('negative', 'neutral', 'positive')
), per_class AS (
  SELECT l.label,
         (SELECT count(*) FROM labelled WHERE real_label = l.label AND predicted_label = l.label) AS tp,
         (SELECT count(*) FROM labelled WHERE predicted_label = l.label) AS predicted,
         (SELECT count(*) FROM labelled WHERE real_label = l.label) AS actual
  FROM (SELECT unnest(['negative', 'neutral', 'positive']) AS label) l
), pr AS (
  SELECT label, tp, predicted, actual,
         tp / NULLIF(predicted, 0) AS precision,
         tp / NULLIF(actual, 0) AS recall
  FROM per_class
)
SELECT *, 2 * precision * recall / NULLIF(precision + recall, 0) AS f1 FROM pr
