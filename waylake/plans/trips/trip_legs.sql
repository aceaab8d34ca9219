-- uses: track_steps
SELECT trip_id, leg_no, vehicle_id, progress_pct, event_time AS ended_at, km, duration_s, speed_kmh,
       CASE WHEN from_lat != latitude OR from_lon != longitude THEN (360 + degrees(atan2(
           sin(radians(longitude - from_lon)) * cos(radians(latitude)),
           cos(radians(from_lat)) * sin(radians(latitude))
           - sin(radians(from_lat)) * cos(radians(latitude)) * cos(radians(longitude - from_lon))))) % 360
       END AS bearing_deg,
       plausible
FROM track_steps
WHERE leg_no > 0
