-- uses: common_positions, valid_messages
WITH merged AS (
    SELECT * FROM (SELECT * FROM valid_messages UNION ALL BY NAME SELECT * FROM common_positions)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, progress_pct, event_time
        ORDER BY broker_time DESC NULLS LAST, topic_partition DESC, msg_offset DESC) = 1
)
SELECT trip_id, progress_pct, event_time, m.vehicle_id, m.model, m.latitude, m.longitude,
       CASE WHEN c.vehicle_id IS NULL THEN 'inserted'
            WHEN m.vehicle_id = c.vehicle_id AND m.model IS NOT DISTINCT FROM c.model
             AND m.latitude = c.latitude AND m.longitude = c.longitude THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN common_positions c USING (trip_id, progress_pct, event_time)
