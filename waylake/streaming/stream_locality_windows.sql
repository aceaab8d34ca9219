-- uses: valid_landing_rows, nearest_locality
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start, locality, count(*) AS reports,
       count(DISTINCT trip_id) AS trip_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM valid_landing_rows JOIN nearest_locality USING (latitude, longitude)
GROUP BY ALL
