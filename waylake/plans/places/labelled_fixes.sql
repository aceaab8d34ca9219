-- uses: common_positions, nearest_locality
SELECT * FROM common_positions JOIN nearest_locality USING (latitude, longitude)
