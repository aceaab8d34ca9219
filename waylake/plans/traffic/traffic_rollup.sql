-- uses: labelled_fixes
SELECT CASE WHEN name IS NOT NULL THEN 'locality' WHEN province IS NOT NULL THEN 'province'
            WHEN comunidad IS NOT NULL THEN 'comunidad' ELSE 'all' END AS grain,
       comunidad, province, name, count(*) AS fixes, count(DISTINCT trip_id) AS trip_count,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM labelled_fixes
GROUP BY ROLLUP (comunidad, province, name)
HAVING count(*) > 0
