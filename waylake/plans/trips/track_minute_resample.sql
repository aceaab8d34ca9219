-- uses: track_steps
WITH minutes AS (
    SELECT *, unnest(generate_series(date_trunc('minute', from_time), event_time, INTERVAL 1 MINUTE)) AS minute_at
    FROM track_steps
    WHERE plausible AND duration_s <= 600
)
SELECT trip_id, leg_no, minute_at,
       from_lat + (latitude - from_lat) * date_diff('second', from_time, minute_at) / duration_s AS latitude,
       from_lon + (longitude - from_lon) * date_diff('second', from_time, minute_at) / duration_s AS longitude,
       minute_at = event_time AS observed
FROM minutes
WHERE minute_at > from_time
