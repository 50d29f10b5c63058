-- uses: operation_rows
SELECT DISTINCT code_name, operation_type, start_date, incident_name, item_name, item_no
FROM operation_rows WHERE in_operation AND item IS NOT NULL
