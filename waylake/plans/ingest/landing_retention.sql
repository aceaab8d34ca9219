WITH timed AS (
    SELECT *, if(regexp_full_match(data_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND data_timestamp >= '0001', try_cast(data_timestamp AS TIMESTAMP), NULL) AS own_time
    FROM landing_positions
), ended AS (
    SELECT *, if(key != '', max(own_time) OVER (PARTITION BY key), own_time) AS ended_at FROM timed
)
SELECT key, nullif(vehicle_id, '') AS vehicle_id, model, latitude, longitude, data_timestamp, progress,
       if(ended_at < TIMESTAMP '2025-05-12', CAST(ended_at AS DATE), NULL) AS archive_date
FROM ended
