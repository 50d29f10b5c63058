-- The rows of both operation tables, and whether each belongs to an operation.
SELECT *,
       code_name IS NOT NULL AND operation_type IS NOT NULL
           AND start_date IS NOT NULL AND incident_name IS NOT NULL AS in_operation,
       [code_name, operation_type, start_date::VARCHAR, incident_name] AS operation,
       agent_letter || '/' || agent_no AS agent,
       item_name || '/' || item_no AS item
FROM (
    SELECT 'operation_completed' AS table_name, 'completed' AS status, * FROM operation_completed
    UNION ALL BY NAME
    SELECT 'operation_ongoing' AS table_name, 'ongoing' AS status, * FROM operation_ongoing
)
