-- uses: inspected_reports
SELECT window_start, count(*) AS messages, sum(value_bytes)::BIGINT AS value_bytes, count(reason) AS invalid,
       count(reason) / count(*) AS invalid_share
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, broker_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           value_bytes, reason
    FROM inspected_reports JOIN message_objects USING (broker_time, topic_partition, msg_offset)
)
GROUP BY window_start
