-- uses: operation_rows
-- The first row of each null-free key in each operation table.
SELECT * FROM operation_rows
WHERE in_operation AND item IS NOT NULL AND agent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY status, operation, item, agent ORDER BY row_id) = 1
