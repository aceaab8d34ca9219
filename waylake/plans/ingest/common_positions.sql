-- uses: valid_landing_rows
SELECT * FROM valid_landing_rows
QUALIFY row_number() OVER (
    PARTITION BY trip_id, progress_pct, event_time ORDER BY latitude, longitude, vehicle_id, model NULLS LAST) = 1
