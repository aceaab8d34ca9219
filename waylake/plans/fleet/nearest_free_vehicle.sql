-- uses: common_positions
WITH requests AS (SELECT DISTINCT trip_id, requested_at, start_lat, start_lon FROM trips),
states AS (
    SELECT r.trip_id, vehicle_id, progress_pct, event_time, km(start_lat, start_lon, latitude, longitude) AS distance_km
    FROM requests r JOIN common_positions f ON event_time BETWEEN requested_at - INTERVAL 6 HOURS AND requested_at
    WHERE abs(start_lat) <= 90 AND abs(start_lon) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY r.trip_id, vehicle_id ORDER BY event_time DESC, progress_pct DESC, f.trip_id DESC) = 1
)
SELECT trip_id, vehicle_id AS free_vehicle_id, distance_km, event_time AS last_seen_at
FROM requests LEFT JOIN (SELECT * FROM states WHERE progress_pct = 100 AND distance_km <= 10) USING (trip_id)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance_km, vehicle_id) = 1
