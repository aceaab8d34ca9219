-- uses: trip_summary
WITH times AS (SELECT unnest([started_at, ended_at]) AS moment FROM trip_summary),
instants AS (SELECT moment FROM times UNION SELECT date_trunc('hour', moment) FROM times),
counted AS (
    SELECT moment, count(trip_id) AS active, count(*) FILTER (started_at = moment) AS starts,
           count(*) FILTER (ended_at = moment) AS ends
    FROM instants LEFT JOIN trip_summary ON moment BETWEEN started_at AND ended_at
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, sum(starts)::BIGINT AS started, sum(ends)::BIGINT AS ended,
       max(active) AS peak_active, first(moment ORDER BY active DESC, moment) AS peak_at
FROM counted
GROUP BY ALL
