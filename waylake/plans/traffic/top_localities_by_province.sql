-- uses: labelled_fixes
WITH weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, province, name, count(DISTINCT trip_id) AS trip_count
    FROM labelled_fixes GROUP BY ALL
)
SELECT w.week_start, w.province,
       row_number() OVER (PARTITION BY w.week_start, w.province ORDER BY w.trip_count DESC, w.name)::INTEGER AS ranking,
       w.name, w.trip_count, coalesce(p.trip_count, 0) AS previous_trip_count
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.province = w.province AND p.name = w.name
QUALIFY ranking <= 5
