-- uses: common_positions
SELECT trip_id, event_time AS restarted_at, vehicle_id, progress_pct,
       lag(vehicle_id) OVER w AS previous_vehicle_id, lag(progress_pct) OVER w AS previous_pct,
       date_diff('second', lag(event_time) OVER w, event_time) AS silence_s
FROM common_positions
WINDOW w AS (PARTITION BY trip_id ORDER BY event_time, progress_pct)
QUALIFY silence_s > 6 * 3600 AND progress_pct < previous_pct
