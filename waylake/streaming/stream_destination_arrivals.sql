-- uses: valid_messages
WITH requests AS MATERIALIZED (SELECT DISTINCT * FROM trips WHERE abs(end_lat) <= 90 AND abs(end_lon) <= 180)
SELECT trip_id, m.vehicle_id, event_time AS reached_at, progress_pct,
       (epoch_us(event_time) - epoch_us(requested_at)) // 1000000 AS elapsed_s
FROM requests JOIN valid_messages m USING (trip_id)
WHERE event_time BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
  AND km(latitude, longitude, end_lat, end_lon) <= 0.5
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY event_time, progress_pct, broker_time, topic_partition, msg_offset) = 1
