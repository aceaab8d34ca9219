SELECT f[1] AS code,
       regexp_replace(arg_max(f[2], line_no), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS province
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM province_lines)
WHERE len(f) >= 2 AND starts_with(f[1], 'ES.')
GROUP BY code
