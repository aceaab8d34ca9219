-- uses: track_steps
SELECT a.trip_id, a.progress_pct, a.event_time, a.vehicle_id, least(a.km, b.km) AS jump_km,
       (a.from_lat + b.latitude) / 2 AS repaired_lat, (a.from_lon + b.longitude) / 2 AS repaired_lon
FROM track_steps a JOIN track_steps b ON a.trip_id = b.trip_id AND b.leg_no = a.leg_no + 1
WHERE a.leg_no > 0 AND jump_km > 1 AND jump_km > 3 * km(a.from_lat, a.from_lon, b.latitude, b.longitude)
