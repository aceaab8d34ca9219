-- uses: track_steps
WITH runs AS (
    SELECT *, max(leg_no) FILTER (leg_no = 0 OR km > 0.05 OR duration_s <= 0) OVER (
        PARTITION BY trip_id ORDER BY leg_no) AS run
    FROM track_steps
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY run) AS stop_no,
       arg_min(vehicle_id, leg_no) AS vehicle_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS fixes, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM runs
GROUP BY trip_id, run
HAVING sum(duration_s) FILTER (leg_no > run) >= 300
