-- Every topic record decoded, or marked rejected with a reason.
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
),
decoded AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'empty'
         WHEN NOT is_object THEN 'malformed'
         WHEN has_label AND label_num IS NULL THEN 'bad_label'
         WHEN has_score AND score_num IS NULL THEN 'bad_score' END AS reason
  FROM nums
)
SELECT partition_id, msg_offset, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce(p->>'$.Id', '') END AS review_id,
       CASE WHEN reason IS NULL THEN coalesce(p->>'$.ProductId', '') END AS product_id,
       CASE WHEN reason IS NULL THEN coalesce(p->>'$.UserId', '') END AS user_id,
       CASE WHEN reason IS NULL THEN coalesce(score_num, 0.0) END AS score,
       CASE WHEN reason IS NULL THEN coalesce(label_num, 0.0) END AS label,
       CASE WHEN reason IS NULL THEN coalesce(p->>'$.clean_text', '') END AS clean_text
FROM decoded
