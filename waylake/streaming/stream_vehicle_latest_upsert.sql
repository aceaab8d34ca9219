-- uses: valid_messages, nearest_locality
SELECT vehicle_id, trip_id, progress_pct, event_time, model, latitude, longitude, locality, progress_pct < 100 AS busy
FROM valid_messages JOIN nearest_locality USING (latitude, longitude)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY event_time DESC, progress_pct DESC, broker_time DESC, topic_partition DESC, msg_offset DESC) = 1
