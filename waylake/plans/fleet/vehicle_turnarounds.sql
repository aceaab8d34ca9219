-- uses: trip_ends
WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY started_at, trip_id) AS n FROM trip_ends)
SELECT t.trip_id, t.vehicle_id, p.trip_id AS previous_trip_id, date_diff('second', p.ended_at, t.started_at) AS idle_s,
       km(p.last_lat, p.last_lon, t.first_lat, t.first_lon) AS reposition_km, p.max_progress = 100 AS previous_arrived
FROM ordered t LEFT JOIN ordered p ON p.vehicle_id = t.vehicle_id AND p.n = t.n - 1
