-- uses: labelled_fixes
WITH marked AS (
    SELECT *, locality IS DISTINCT FROM lag(locality) OVER (
        PARTITION BY trip_id ORDER BY progress_pct, event_time) AS enters
    FROM labelled_fixes
), numbered AS (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY trip_id ORDER BY progress_pct, event_time) AS visit_no
    FROM marked
)
SELECT trip_id, visit_no, locality, first(event_time ORDER BY progress_pct, event_time) AS entered_at,
       last(event_time ORDER BY progress_pct, event_time) AS last_seen_at, count(*) AS fixes
FROM numbered
GROUP BY ALL
