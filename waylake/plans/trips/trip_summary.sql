-- uses: track_steps
SELECT trip_id, first(vehicle_id ORDER BY leg_no) AS vehicle_id, first(model ORDER BY leg_no) AS model,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       min(event_time) FILTER (progress_pct = 100) AS arrived_at, count(*) AS fixes,
       max(progress_pct) AS max_progress, coalesce(sum(km), 0) AS track_km,
       coalesce(sum(km) FILTER (plausible), 0) AS plausible_km, max(speed_kmh) FILTER (plausible) AS top_speed_kmh
FROM track_steps
GROUP BY trip_id
