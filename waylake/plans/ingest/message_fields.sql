-- uses: message_objects
SELECT topic_partition, msg_offset, broker_time, field.key AS field_name, field.type AS json_type,
       field.value ->> '$' AS text
FROM message_objects, json_each(object) AS field
