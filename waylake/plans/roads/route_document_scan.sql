-- uses: route_vertices
SELECT route_id, status, nullif(count(lat), 0) AS vertices,
       CASE WHEN status = 'usable' THEN coalesce(sum(km(lat, lon, next_lat, next_lon)), 0) END AS length_km,
       planned_seconds, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM route_geometries LEFT JOIN route_vertices USING (route_id)
GROUP BY route_id, status, planned_seconds
