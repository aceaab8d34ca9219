-- uses: common_positions, route_vertices
WITH flat AS (
    SELECT trip_id, progress_pct, event_time, 111.195 * cos(radians(latitude)) AS east,
           (lon - longitude) * east AS x, (lat - latitude) * 111.195 AS y,
           coalesce(next_lon - lon, 0) * east AS dx, coalesce(next_lat - lat, 0) * 111.195 AS dy
    FROM common_positions
    JOIN (SELECT DISTINCT trip_id, route_id FROM trips) USING (trip_id)
    JOIN route_vertices USING (route_id)
), feet AS (
    SELECT *, if(dx = 0 AND dy = 0, 0, greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
    FROM flat
), offsets AS (
    SELECT trip_id, progress_pct, event_time, min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2))) AS offset_km
    FROM feet GROUP BY ALL
)
SELECT trip_id, count(*) AS fixes, count(*) FILTER (offset_km > 0.1) AS off_route,
       min(progress_pct) FILTER (offset_km > 0.1) AS first_off_pct, avg(offset_km) AS mean_offset_km,
       max(offset_km) AS max_offset_km
FROM offsets
GROUP BY trip_id
