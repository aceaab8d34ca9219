-- uses: common_positions, gazetteer_build
WITH spots AS (
    SELECT latitude, longitude, unnest(arg_min(spot_no, km(latitude, longitude, lat, lon), 3)) AS spot_no
    FROM (SELECT DISTINCT latitude, longitude FROM common_positions),
         (SELECT lat, lon, min(line_no) AS spot_no FROM gazetteer_build GROUP BY ALL)
    GROUP BY latitude, longitude
), candidates AS (
    SELECT *, km(latitude, longitude, lat, lon) AS distance_km
    FROM common_positions
    JOIN spots USING (latitude, longitude)
    JOIN (SELECT *, min(line_no) OVER (PARTITION BY lat, lon) AS spot_no FROM gazetteer_build) USING (spot_no)
)
SELECT trip_id, progress_pct, event_time,
       row_number() OVER (PARTITION BY trip_id, progress_pct, event_time ORDER BY distance_km, line_no)::INTEGER AS nearness,
       line_no, name, distance_km
FROM candidates
QUALIFY nearness <= 3
