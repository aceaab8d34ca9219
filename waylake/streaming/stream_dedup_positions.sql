-- uses: valid_messages
SELECT DISTINCT trip_id, progress_pct, event_time, vehicle_id, model, latitude, longitude FROM valid_messages
