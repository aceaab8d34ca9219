-- uses: common_positions
WITH marked AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY vehicle_id) AS total,
           lower(trim(model, ' ')) IS DISTINCT FROM lag(lower(trim(model, ' '))) OVER w AS opens
    FROM common_positions
    WHERE model IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, trip_id, progress_pct)
)
SELECT vehicle_id, row_number() OVER v AS version_no, model, event_time AS valid_from,
       lead(event_time) OVER v AS valid_to, coalesce(lead(n) OVER v, total + 1) - n AS fixes
FROM marked
WHERE opens
WINDOW v AS (PARTITION BY vehicle_id ORDER BY n)
