-- uses: inspected_reports
SELECT key AS trip_id, progress_pct, event_time, vehicle_id, model, lat AS latitude, lon AS longitude,
       broker_time, topic_partition, msg_offset
FROM inspected_reports
WHERE source = 'topic' AND reason IS NULL
