-- uses: trip_summary
SELECT v.model, count(*) AS started, count(*) FILTER (max_progress >= 25) AS reached_25,
       count(*) FILTER (max_progress >= 50) AS reached_50, count(*) FILTER (max_progress >= 75) AS reached_75,
       count(*) FILTER (max_progress >= 100) AS arrived, arrived / started AS arrival_rate
FROM trip_summary LEFT JOIN vehicles v USING (vehicle_id)
GROUP BY v.model
