SELECT topic_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS lost, lag(broker_time) OVER w AS before_time,
       broker_time AS after_time
FROM position_messages
WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY lost > 0
