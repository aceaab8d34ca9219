-- uses: route_geometries
SELECT route_id, vertex_no, vertex[1] AS lon, vertex[2] AS lat,
       lead(vertex[1]) OVER w AS next_lon, lead(vertex[2]) OVER w AS next_lat
FROM (SELECT route_id, unnest(coordinates) AS vertex, generate_subscripts(coordinates, 1) - 1 AS vertex_no FROM route_geometries)
WINDOW w AS (PARTITION BY route_id ORDER BY vertex_no)
