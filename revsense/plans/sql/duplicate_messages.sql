-- Payloads seen at two or more positions.
SELECT payload, count(*) AS copies,
       arg_min(partition_id, (partition_id, msg_offset)) AS first_partition,
       arg_min(msg_offset, (partition_id, msg_offset)) AS first_offset
FROM review_messages
WHERE payload IS NOT NULL
GROUP BY payload
HAVING count(*) >= 2
