WITH delays AS (
    SELECT (l.scored_at AT TIME ZONE 'UTC')::DATE AS day,
           CAST(floor((epoch_us(l.scored_at) - epoch_us(m.sent_at)) / 1e6) AS BIGINT) AS delay
    FROM scoring_log l JOIN review_messages m USING (partition_id, msg_offset)
    WHERE l.scored_at IS NOT NULL),
ranked AS (
    SELECT day, delay, row_number() OVER (PARTITION BY day ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY day) AS scorings
    FROM delays)
SELECT day, count(*) AS scorings,
       min(delay) FILTER (place * 100 >= scorings * 50) AS p50_seconds,
       min(delay) FILTER (place * 100 >= scorings * 95) AS p95_seconds,
       min(delay) FILTER (place * 100 >= scorings * 99) AS p99_seconds,
       max(delay) AS max_seconds
FROM ranked GROUP BY day
