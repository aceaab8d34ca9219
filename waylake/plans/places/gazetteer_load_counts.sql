-- uses: gazetteer_build
SELECT (SELECT count(*) FROM province_names) AS province_codes,
       (SELECT count(*) FROM place_fields) AS raw_places,
       (SELECT count(*) FROM place_fields WHERE populated) AS populated_places,
       count(*) AS localities,
       count(*) FILTER (province = 'Desconocida') AS unknown_province,
       count(*) FILTER (comunidad = 'Desconocida') AS unknown_comunidad
FROM gazetteer_build
