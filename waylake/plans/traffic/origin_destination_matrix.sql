-- uses: trip_ends, nearest_locality
SELECT a.locality AS origin, b.locality AS destination, count(*) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count, median(date_diff('second', started_at, arrived_at)) AS median_duration_s,
       count(*) / sum(count(*)) OVER (PARTITION BY a.locality) AS origin_share
FROM trip_ends
JOIN nearest_locality a ON a.latitude = first_lat AND a.longitude = first_lon
JOIN nearest_locality b ON b.latitude = last_lat AND b.longitude = last_lon
WHERE arrived_at IS NOT NULL
GROUP BY a.locality, b.locality
