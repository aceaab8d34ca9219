-- uses: message_parse
WITH reports AS (
    SELECT *, 'landing' AS source FROM landing_positions
    UNION ALL BY NAME
    SELECT parsed.*, broker_time, 'topic' AS source
    FROM message_parse parsed JOIN position_messages USING (topic_partition, msg_offset)
), typed AS (
    SELECT *, number(latitude) AS lat, number(longitude) AS lon,
           CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND data_timestamp >= '0001' THEN try_cast(data_timestamp AS TIMESTAMP) END AS event_time,
           CASE WHEN regexp_full_match(progress, '\d{1,3}%') THEN rtrim(progress, '%')::INTEGER END AS progress_pct
    FROM reports
)
SELECT *,
       CASE WHEN coalesce(key, '') = '' THEN 'no_trip'
            WHEN coalesce(vehicle_id, model, latitude, longitude, data_timestamp, progress) IS NULL THEN 'unparsed'
            WHEN coalesce(vehicle_id, '') = '' THEN 'no_vehicle'
            WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            WHEN lat = 0 AND lon = 0 THEN 'zero_position'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN progress_pct IS NULL OR progress_pct > 100 THEN 'bad_progress'
       END AS reason
FROM typed
