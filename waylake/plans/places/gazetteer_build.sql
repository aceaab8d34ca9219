-- uses: located_places, province_names
SELECT line_no, name, coalesce(province, 'Desconocida') AS province,
       coalesce(comunidad, 'Desconocida') AS comunidad, lat, lon
FROM located_places
LEFT JOIN province_names ON code = 'ES.' || admin2_code
LEFT JOIN region_codes USING (admin1_code)
WHERE populated
