-- uses: track_steps
SELECT trip_id, arg_min(vehicle_id, leg_no) AS vehicle_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS points, list([longitude, latitude] ORDER BY leg_no) AS coordinates
FROM track_steps
GROUP BY trip_id
HAVING count(*) >= 2
