-- uses: route_progress_steps
SELECT trip_id AS key, vehicle_id, model, latitude, longitude,
       strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS data_timestamp, progress_pct || '%' AS progress
FROM (SELECT DISTINCT * FROM trips) JOIN vehicles USING (vehicle_id) JOIN route_progress_steps USING (route_id)
