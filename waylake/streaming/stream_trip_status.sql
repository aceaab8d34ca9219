-- uses: valid_messages
WITH heard AS (
    SELECT trip_id, min(progress_pct) AS min_pct, max(progress_pct) AS max_pct, min(event_time) AS first_at,
           max(event_time) AS last_at, max(broker_time) AS last_heard
    FROM valid_messages GROUP BY trip_id
)
SELECT trip_id,
       CASE WHEN max_pct = 100 THEN 'arrived'
            WHEN last_heard + INTERVAL 1800 SECONDS < (SELECT max(broker_time) FROM position_messages) THEN 'stalled'
            ELSE 'en_route' END AS status,
       min_pct, max_pct, first_at, last_at, last_heard,
       CASE WHEN max_pct = 100 THEN 0
            WHEN max_pct > min_pct THEN date_diff('second', first_at, last_at) * (100 - max_pct) / (max_pct - min_pct)
       END AS remaining_s
FROM heard
