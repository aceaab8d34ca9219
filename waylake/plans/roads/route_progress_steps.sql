-- uses: route_vertices
WITH samples AS (
    SELECT *, vertex_no // 4 AS step, count(*) OVER (PARTITION BY route_id) AS steps
    FROM route_vertices
    WHERE vertex_no % 4 = 0
)
SELECT route_id, trunc(step::DOUBLE / (steps - 1) * 100)::INTEGER AS progress_pct, min(vertex_no)::INTEGER AS vertex_no,
       arg_min(lat, step) AS latitude, arg_min(lon, step) AS longitude
FROM samples
WHERE steps >= 2
GROUP BY 1, 2
