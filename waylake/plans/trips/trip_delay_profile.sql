-- uses: trip_summary, route_document_scan
WITH ratios AS (
    SELECT requested_at, date_diff('second', started_at, arrived_at) AS taken_s, taken_s / planned_seconds AS ratio
    FROM trip_summary
    JOIN (SELECT DISTINCT trip_id, route_id, requested_at FROM trips) USING (trip_id)
    JOIN route_document_scan USING (route_id)
    WHERE planned_seconds > 0 AND taken_s >= 60
)
SELECT isodow(requested_at)::INTEGER AS day_of_week, hour(requested_at)::INTEGER AS hour_of_day,
       count(*) AS trip_count, count(*) FILTER (ratio > 1.2) AS delayed,
       quantile_cont(ratio, 0.5) AS median_ratio, quantile_cont(ratio, 0.9) AS p90_ratio
FROM ratios
GROUP BY ALL
