-- uses: valid_messages
WITH lags AS (
    SELECT vehicle_id, floor((epoch_us(broker_time) - epoch_us(event_time))::DECIMAL(30) * 0.001)::BIGINT AS lag_ms,
           progress_pct < max(progress_pct) OVER (
               PARTITION BY trip_id ORDER BY broker_time, topic_partition, msg_offset) AS overtaken
    FROM valid_messages
)
SELECT vehicle_id, count(*) AS messages, count(*) FILTER (lag_ms > 600000) AS late,
       count(*) FILTER (lag_ms < 0) AS ahead, count(*) FILTER (overtaken) AS out_of_order,
       list_sort(list(lag_ms))[(count(*) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY vehicle_id
