-- uses: valid_messages
SELECT trip_id, broker_time AS silent_from, vehicle_id, max(progress_pct) OVER w AS max_pct,
       lead(broker_time) OVER w AS resumed_at
FROM valid_messages
WINDOW w AS (PARTITION BY trip_id ORDER BY broker_time, topic_partition, msg_offset)
QUALIFY max_pct < 100
    AND coalesce(resumed_at, (SELECT max(broker_time) FROM position_messages)) > broker_time + INTERVAL 600 SECONDS
