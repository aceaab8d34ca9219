-- uses: trip_summary
SELECT * FROM trip_summary JOIN (
    SELECT trip_id, arg_min(latitude, leg_no) AS first_lat, arg_min(longitude, leg_no) AS first_lon,
           arg_max(latitude, leg_no) AS last_lat, arg_max(longitude, leg_no) AS last_lon
    FROM track_steps GROUP BY trip_id
) USING (trip_id)
