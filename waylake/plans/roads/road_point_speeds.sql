-- uses: route_vertices, track_steps
WITH points AS (SELECT DISTINCT lon, lat, floor(lat * 1000) + unnest([-1, 0, 1]) AS band FROM route_vertices),
snapped AS (
    SELECT lon, lat, speed_kmh, isodow(event_time) <= 5 AND hour(event_time) IN (7, 8, 17, 18) AS rush
    FROM track_steps JOIN points ON band = floor(latitude * 1000)
    WHERE plausible AND km(latitude, longitude, lat, lon) <= 0.1
    QUALIFY row_number() OVER (PARTITION BY trip_id, leg_no ORDER BY km(latitude, longitude, lat, lon), lon, lat) = 1
)
SELECT lon, lat, count(*) AS legs, count(*) FILTER (rush) AS rush_legs, avg(speed_kmh) FILTER (rush) AS rush_kmh,
       avg(speed_kmh) FILTER (NOT rush) AS other_kmh
FROM snapped
GROUP BY ALL
