-- Topic records without a log row up to ten minutes after they were sent.
SELECT m.partition_id, m.msg_offset, m.sent_at
FROM review_messages m
WHERE NOT EXISTS (
    SELECT 1 FROM scoring_log l
    WHERE l.partition_id = m.partition_id AND l.msg_offset = m.msg_offset
      AND l.scored_at <= m.sent_at + INTERVAL 10 MINUTE)
