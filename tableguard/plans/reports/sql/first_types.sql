-- The first row of each null-free type key.
SELECT * EXCLUDE (row_id) FROM equipment_type WHERE type_code IS NOT NULL AND ordinal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY type_code, ordinal ORDER BY row_id) = 1
