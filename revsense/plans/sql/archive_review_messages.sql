-- Accepted topic records, decoded, with their send time.
WITH fixed AS (
  -- Bare NaN and infinities are numbers to the topic's JSON writer, not to DuckDB's parser.
  SELECT partition_id, msg_offset, sent_at, payload,
         regexp_replace(payload, ':\s*(-?Infinity|NaN)\s*([,}])', ': "<non-finite>"\2', 'g') AS p
  FROM review_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' ELSE false END AS is_object FROM fixed
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_exists(p, '$.label') END AS has_label,
    CASE WHEN is_object THEN json_exists(p, '$.Score') END AS has_score,
    CASE WHEN is_object THEN p->>'$.label' END AS label_text,
    CASE WHEN is_object THEN p->>'$.Score' END AS score_text
  FROM parsed
),
nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(label_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(label_text) AS DOUBLE) END AS label_num,
    CASE WHEN regexp_full_match(trim(score_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score_num
  FROM fields
)
SELECT partition_id, msg_offset, sent_at,
       coalesce(p->>'$.Id', '') AS review_id,
       coalesce(p->>'$.ProductId', '') AS product_id,
       coalesce(p->>'$.UserId', '') AS user_id,
       coalesce(score_num, 0.0) AS score,
       coalesce(label_num, 0.0) AS label,
       coalesce(p->>'$.clean_text', '') AS clean_text
FROM nums
WHERE payload IS NOT NULL AND is_object
  AND NOT (has_label AND label_num IS NULL)
  AND NOT (has_score AND score_num IS NULL)
