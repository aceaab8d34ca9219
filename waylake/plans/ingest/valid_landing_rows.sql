-- uses: inspected_reports
SELECT key AS trip_id, progress_pct, event_time, vehicle_id, model, lat AS latitude, lon AS longitude
FROM inspected_reports
WHERE source = 'landing' AND reason IS NULL
