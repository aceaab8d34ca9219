-- uses: message_parse
SELECT ingest_date, name, count(*) AS records, count(DISTINCT trip_id) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM (
    SELECT requested_at::DATE AS ingest_date, 'trips' AS name, trip_id, vehicle_id FROM trips
    UNION ALL
    SELECT broker_time::DATE, 'positions', parsed.key, vehicle_id
    FROM message_parse parsed JOIN position_messages USING (topic_partition, msg_offset)
)
GROUP BY ALL
