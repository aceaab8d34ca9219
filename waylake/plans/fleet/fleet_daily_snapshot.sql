-- uses: common_positions
SELECT snapshot_date, v.vehicle_id, trip_id, progress_pct, latitude, longitude,
       date_diff('second', event_time, snapshot_date::TIMESTAMP) AS age_s
FROM (SELECT DISTINCT requested_at::DATE AS snapshot_date FROM trips)
JOIN vehicles v ON true
LEFT JOIN common_positions f ON f.vehicle_id = v.vehicle_id AND event_time <= snapshot_date::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, v.vehicle_id ORDER BY event_time DESC, progress_pct DESC, trip_id DESC) = 1
