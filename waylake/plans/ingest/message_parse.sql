-- uses: message_objects, message_fields
WITH numbers AS (
    SELECT *, CASE WHEN json_type = 'DOUBLE' AND regexp_matches(text, '[.eE]') THEN text::DOUBLE END AS number,
           trim(regexp_replace(text, '[eE].*|[-.]', '', 'g'), '0') AS digits
    FROM message_fields
), rendered AS (
    SELECT topic_partition, msg_offset, field_name,
           CASE WHEN number != 0 AND (abs(number) < 1e-3 OR abs(number) >= 1e7)
                THEN if(number < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || split_part(printf('%.14e', number), 'e', 2)::INTEGER
                ELSE text END AS text
    FROM numbers
)
SELECT key,
       nullif(max(text) FILTER (field_name = 'vehicle_id'), '') AS vehicle_id,
       max(text) FILTER (field_name = 'model') AS model,
       max(text) FILTER (field_name = 'latitude') AS latitude,
       max(text) FILTER (field_name = 'longitude') AS longitude,
       max(text) FILTER (field_name = 'data_timestamp') AS data_timestamp,
       max(text) FILTER (field_name = 'progress') AS progress,
       topic_partition, msg_offset
FROM message_objects LEFT JOIN rendered USING (topic_partition, msg_offset)
GROUP BY key, topic_partition, msg_offset
