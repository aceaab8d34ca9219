-- uses: message_fields
SELECT field_name,
       CASE WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       field_name IN ('vehicle_id', 'model', 'latitude', 'longitude', 'data_timestamp', 'progress') AS declared
FROM message_fields
GROUP BY 1, 2
