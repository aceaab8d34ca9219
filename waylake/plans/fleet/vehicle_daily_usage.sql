-- uses: track_steps
WITH days AS (
    SELECT vehicle_id, event_time::DATE AS event_date, count(*) AS fixes, count(DISTINCT trip_id) AS trip_count,
           coalesce(sum(km) FILTER (plausible), 0) AS km,
           coalesce(sum(duration_s) FILTER (plausible AND speed_kmh > 3), 0)::BIGINT AS moving_s
    FROM track_steps
    GROUP BY ALL
)
SELECT vehicle_id, event_date, model, fixes, trip_count, km, moving_s,
       sum(km) OVER (PARTITION BY vehicle_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING) AS km_7d,
       sum(km) OVER (PARTITION BY vehicle_id ORDER BY event_date) AS km_total
FROM days LEFT JOIN vehicles USING (vehicle_id)
