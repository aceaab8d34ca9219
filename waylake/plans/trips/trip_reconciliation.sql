-- uses: inspected_reports
WITH booked AS (SELECT DISTINCT trip_id, vehicle_id AS booked_vehicle, route_id, requested_at FROM trips),
heard AS (SELECT key AS trip_id, vehicle_id FROM inspected_reports WHERE reason IS NULL)
SELECT trip_id, booked_vehicle, count(vehicle_id) AS reports,
       CASE WHEN requested_at IS NULL THEN 'unbooked'
            WHEN (booked_vehicle IN (SELECT vehicle_id FROM vehicles)) IS NOT TRUE THEN 'unknown_vehicle'
            WHEN (route_id IN (SELECT route_id FROM route_documents)) IS NOT TRUE THEN 'unknown_route'
            WHEN count(vehicle_id) = 0 THEN 'silent'
            WHEN bool_or(vehicle_id != booked_vehicle) THEN 'wrong_vehicle'
            ELSE 'ok' END AS verdict
FROM booked FULL JOIN heard USING (trip_id)
GROUP BY trip_id, booked_vehicle, route_id, requested_at
