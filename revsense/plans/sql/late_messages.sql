-- Records sent earlier than a record at a lower offset of the same topic partition.
WITH r AS (
  SELECT partition_id, msg_offset, sent_at,
         max(sent_at) OVER (PARTITION BY partition_id ORDER BY msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_sent_at
  FROM review_messages
)
SELECT partition_id, msg_offset, sent_at, latest_earlier_sent_at,
       (epoch_us(latest_earlier_sent_at) - epoch_us(sent_at)) / 1e6 AS seconds_late
FROM r WHERE sent_at < latest_earlier_sent_at
