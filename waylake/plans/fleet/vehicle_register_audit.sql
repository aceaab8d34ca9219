-- uses: inspected_reports
WITH latest AS (
    SELECT * FROM inspected_reports
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY event_time DESC, progress_pct DESC, model DESC NULLS LAST) = 1
)
SELECT vehicle_id, v.model AS registered_model, l.model AS reported_model, event_time AS last_seen_at,
       CASE WHEN busy IS NULL THEN 'unregistered'
            WHEN event_time IS NULL THEN 'never_heard'
            WHEN v.model IS NULL AND l.model IS NOT NULL THEN 'model_unregistered'
            WHEN lower(trim(l.model, ' ')) != lower(trim(v.model, ' ')) THEN 'wrong_model'
            WHEN busy != (progress_pct < 100) THEN 'stale_state'
            ELSE 'ok' END AS verdict
FROM vehicles v FULL JOIN latest l USING (vehicle_id)
