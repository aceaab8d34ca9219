-- uses: common_positions
WITH steps AS (
    SELECT *, row_number() OVER w - 1 AS leg_no, lag(event_time) OVER w AS from_time,
           lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
    FROM common_positions
    WINDOW w AS (PARTITION BY trip_id ORDER BY progress_pct, event_time)
)
SELECT *, km(from_lat, from_lon, latitude, longitude) AS km,
       date_diff('second', from_time, event_time) AS duration_s,
       CASE WHEN duration_s > 0 THEN 3600 * km / duration_s END AS speed_kmh,
       coalesce(speed_kmh <= 250, false) AS plausible
FROM steps
