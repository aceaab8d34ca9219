-- uses: position_labels
SELECT * REPLACE (nullif(vehicle_id, '') AS vehicle_id) FROM position_labels
