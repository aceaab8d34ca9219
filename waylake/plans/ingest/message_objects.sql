SELECT topic_partition, msg_offset, broker_time, decode(key, 'replace') AS key,
       coalesce(octet_length(value), 0) AS value_bytes,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
FROM (SELECT *, try(decode(value)) AS text FROM position_messages)
