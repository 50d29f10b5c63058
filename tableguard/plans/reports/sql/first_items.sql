-- The first row of each null-free item key.
SELECT * EXCLUDE (row_id) FROM equipment WHERE item_name IS NOT NULL AND item_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_name, item_no ORDER BY row_id) = 1
