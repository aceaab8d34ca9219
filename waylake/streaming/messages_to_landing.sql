-- uses: message_parse
SELECT * EXCLUDE (topic_partition, msg_offset) FROM message_parse
