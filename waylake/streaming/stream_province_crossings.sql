-- uses: labelled_fixes
SELECT trip_id, progress_pct, event_time, vehicle_id,
       lag(province) OVER (PARTITION BY trip_id ORDER BY progress_pct, event_time) AS from_province,
       province AS to_province
FROM labelled_fixes
QUALIFY from_province != to_province
