-- uses: locality_visits
WITH onward AS (
    SELECT trip_id, list(locality) OVER (PARTITION BY trip_id ORDER BY visit_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS labels
    FROM locality_visits
), corridors AS (
    SELECT trip_id, labels[:n] AS corridor FROM (SELECT *, unnest(range(2, len(labels) + 1)) AS n FROM onward)
)
SELECT corridor[1] AS stage_1, corridor[2] AS stage_2, corridor[3] AS stage_3, corridor[4] AS stage_4,
       len(corridor)::INTEGER AS stages, count(DISTINCT trip_id) AS trip_count, count(*) AS passages
FROM corridors
GROUP BY corridor
HAVING trip_count >= 3
