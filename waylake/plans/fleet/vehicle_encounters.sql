-- uses: common_positions
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, count(*) AS contacts,
       count(DISTINCT a.progress_pct)::INTEGER AS stages_a, count(DISTINCT b.progress_pct)::INTEGER AS stages_b,
       min(least(a.event_time, b.event_time)) AS first_at, max(greatest(a.event_time, b.event_time)) AS last_at,
       min(km(a.latitude, a.longitude, b.latitude, b.longitude)) AS closest_km
FROM common_positions a
JOIN common_positions b ON b.event_time BETWEEN a.event_time - INTERVAL 60 SECONDS AND a.event_time + INTERVAL 60 SECONDS
WHERE a.trip_id < b.trip_id AND a.vehicle_id != b.vehicle_id
  AND km(a.latitude, a.longitude, b.latitude, b.longitude) <= 0.1
GROUP BY ALL
