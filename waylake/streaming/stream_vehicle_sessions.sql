-- uses: valid_landing_rows
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) + INTERVAL 1800 SECONDS AS opens
    FROM valid_landing_rows
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS session_no FROM marked
)
SELECT vehicle_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS reports,
       count(DISTINCT trip_id) AS trip_count
FROM numbered
GROUP BY vehicle_id, session_no
