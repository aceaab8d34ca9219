-- uses: track_steps
WITH runs AS (
    SELECT *, max(leg_no) FILTER (NOT (plausible AND speed_kmh > 120)) OVER (
        PARTITION BY trip_id ORDER BY leg_no) AS run
    FROM track_steps
)
SELECT trip_id, min(leg_no) AS first_leg_no, arg_min(vehicle_id, leg_no) AS vehicle_id,
       arg_min(from_time, leg_no) AS started_at, arg_max(event_time, leg_no) AS ended_at, count(*) AS legs,
       sum(runs.km) AS km, 3600 * sum(runs.km) / sum(duration_s) AS mean_speed_kmh, max(speed_kmh) AS top_speed_kmh
FROM runs
WHERE leg_no > run
GROUP BY trip_id, run
HAVING count(*) >= 2
