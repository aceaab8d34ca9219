-- uses: message_parse
WITH checked AS (
    SELECT topic_partition, msg_offset, value_bytes, object,
           concat_ws(',', if(p.key != '', NULL, 'key'), if(vehicle_id != '', NULL, 'vehicle_id'),
                     if(model != '', NULL, 'model'), if(latitude != '', NULL, 'latitude'),
                     if(longitude != '', NULL, 'longitude'), if(data_timestamp != '', NULL, 'data_timestamp'),
                     if(progress != '', NULL, 'progress')) AS lacking
    FROM message_parse p JOIN message_objects USING (topic_partition, msg_offset)
)
SELECT topic_partition, msg_offset,
       CASE WHEN value_bytes = 0 THEN 'empty' WHEN object IS NULL THEN 'malformed' ELSE 'incomplete' END AS reason,
       if(object IS NULL, NULL, lacking) AS missing_fields, value_bytes
FROM checked
WHERE lacking != ''
