-- uses: located_places, province_names
SELECT admin1_code, admin2_code, count(*) AS localities, by_short.province AS short_key_name,
       by_long.province AS long_key_name, by_long.province IS NOT NULL AND by_short.province IS NULL AS recovered
FROM located_places
LEFT JOIN province_names by_short ON by_short.code = 'ES.' || admin2_code
LEFT JOIN province_names by_long ON by_long.code = 'ES.' || admin1_code || '.' || admin2_code
WHERE populated
GROUP BY ALL
