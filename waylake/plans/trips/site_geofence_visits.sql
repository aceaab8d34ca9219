-- uses: common_positions, located_places
SELECT line_no, trip_id, name AS site_name, count(*) AS fixes, min(event_time) AS first_at,
       max(event_time) AS last_at, min(km(latitude, longitude, lat, lon)) AS closest_km
FROM common_positions, located_places
WHERE feature_class = 'S' AND feature_code IN ('AIRP', 'RSTN') AND km(latitude, longitude, lat, lon) <= 0.5
GROUP BY ALL
