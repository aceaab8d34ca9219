-- uses: route_vertices
SELECT lon AS from_lon, lat AS from_lat, next_lon AS to_lon, next_lat AS to_lat,
       km(lat, lon, next_lat, next_lon) AS km, count(DISTINCT route_id) AS route_count,
       count(DISTINCT trip_id) AS trip_count
FROM route_vertices LEFT JOIN trips USING (route_id)
WHERE lon != next_lon OR lat != next_lat
GROUP BY lon, lat, next_lon, next_lat
