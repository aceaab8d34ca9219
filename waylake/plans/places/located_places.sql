-- uses: place_fields
SELECT * FROM place_fields WHERE lat IS NOT NULL AND lon IS NOT NULL
