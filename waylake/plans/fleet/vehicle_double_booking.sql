-- uses: trip_summary
SELECT a.trip_id, vehicle_id, count(*) AS clashes, first(b.trip_id ORDER BY b.started_at, b.trip_id) AS first_clash
FROM trip_summary a JOIN trip_summary b USING (vehicle_id)
WHERE a.trip_id != b.trip_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
