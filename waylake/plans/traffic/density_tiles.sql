-- uses: common_positions
SELECT zoom, least(floor((longitude + 180) / 360 * pow(2, zoom)), pow(2, zoom) - 1)::INTEGER AS tile_x,
       floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * pow(2, zoom))::INTEGER AS tile_y,
       count(*) AS fixes, count(DISTINCT vehicle_id) AS vehicle_count
FROM (SELECT *, unnest([6, 9, 12, 15]) AS zoom FROM common_positions WHERE latitude BETWEEN -85 AND 85)
GROUP BY ALL
