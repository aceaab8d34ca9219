-- uses: nearest_locality
SELECT trip_id, coalesce(a.locality, 'Desconocido') AS origin, coalesce(b.locality, 'Desconocido') AS destination,
       km(a.latitude, a.longitude, b.latitude, b.longitude) AS direct_km
FROM (SELECT DISTINCT * FROM trips)
LEFT JOIN nearest_locality a ON a.latitude = start_lat AND a.longitude = start_lon
LEFT JOIN nearest_locality b ON b.latitude = end_lat AND b.longitude = end_lon
