-- uses: inspected_reports, nearest_locality
SELECT source, key AS trip_id, vehicle_id, model, r.latitude, r.longitude, data_timestamp, progress,
       coalesce(locality, 'Desconocido') AS localidad_actual
FROM inspected_reports r LEFT JOIN nearest_locality n ON n.latitude = r.lat AND n.longitude = r.lon
