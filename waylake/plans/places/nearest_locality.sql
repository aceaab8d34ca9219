-- uses: gazetteer_build, inspected_reports
WITH points AS (
    SELECT lat AS latitude, lon AS longitude FROM inspected_reports
    UNION SELECT start_lat, start_lon FROM trips
    UNION SELECT end_lat, end_lon FROM trips
), chosen AS (
    SELECT latitude, longitude, arg_min(line_no, km(latitude, longitude, lat, lon)) AS line_no
    FROM (SELECT * FROM points WHERE isfinite(latitude) AND isfinite(longitude))
    LEFT JOIN (SELECT lat, lon, min(line_no) AS line_no FROM gazetteer_build GROUP BY ALL) ON true
    GROUP BY ALL
)
SELECT latitude, longitude,
       coalesce(coalesce(name, '') || ', ' || province, 'Desconocido') AS locality,
       if(line_no IS NULL, 'Desconocido', coalesce(name, '')) AS name,
       coalesce(province, 'Desconocido') AS province, coalesce(comunidad, 'Desconocido') AS comunidad
FROM chosen LEFT JOIN gazetteer_build USING (line_no)
