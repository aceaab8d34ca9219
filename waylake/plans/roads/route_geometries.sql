WITH objects AS (
    SELECT route_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM route_documents
), members AS (
    SELECT *, object -> '$.routes[0].geometry.coordinates' AS listed, object -> '$.routes[0].duration' AS duration,
           regexp_full_match(listed::VARCHAR, '\[(\[[-+.\deE]+,[-+.\deE]+\],?)+\]') AS usable
    FROM objects
)
SELECT route_id, CASE WHEN object IS NULL THEN 'unreadable' WHEN usable THEN 'usable' ELSE 'no_geometry' END AS status,
       CASE WHEN usable THEN listed END::DOUBLE[][] AS coordinates,
       CASE WHEN usable AND json_type(duration) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN duration::DOUBLE END AS planned_seconds
FROM members
