-- uses: inspected_reports
SELECT key, vehicle_id, model, latitude, longitude, data_timestamp, progress, reason
FROM inspected_reports
WHERE source = 'landing' AND reason IS NOT NULL
