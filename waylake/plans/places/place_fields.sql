SELECT line_no, name, number(lat) AS lat, number(lon) AS lon, feature_class, feature_code, admin1_code,
       admin2_code,
       feature_class = 'P' AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLC', 'PPLG') AS populated
FROM (
    SELECT line_no, nullif(f[2], '') AS name, f[5] AS lat, f[6] AS lon, f[7] AS feature_class,
           f[8] AS feature_code, nullif(f[11], '') AS admin1_code, nullif(f[12], '') AS admin2_code
    FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM place_lines WHERE line != '')
)
