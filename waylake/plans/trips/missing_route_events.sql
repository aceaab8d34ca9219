-- uses: routes_to_messages, inspected_reports
WITH due AS (SELECT key AS trip_id, rtrim(progress, '%')::INTEGER AS progress_pct FROM routes_to_messages),
heard AS (SELECT DISTINCT key AS trip_id, progress_pct, 1 AS was_heard FROM inspected_reports WHERE reason IS NULL),
runs AS (
    SELECT *, count(was_heard) OVER (PARTITION BY trip_id ORDER BY progress_pct) AS run
    FROM due LEFT JOIN heard USING (trip_id, progress_pct)
), gaps AS (SELECT *, count(*) FILTER (was_heard IS NULL) OVER (PARTITION BY trip_id, run) AS gap FROM runs),
extra AS (SELECT trip_id, count(*) AS n FROM heard ANTI JOIN due USING (trip_id, progress_pct) GROUP BY ALL)
SELECT trip_id, count(*)::INTEGER AS expected, (count(*) - count(was_heard))::INTEGER AS missing,
       min(progress_pct) FILTER (was_heard IS NULL) AS first_missing_pct, max(gap)::INTEGER AS longest_gap,
       coalesce(max(n), 0)::INTEGER AS unexpected
FROM gaps LEFT JOIN extra USING (trip_id)
GROUP BY trip_id
