SELECT 'incident' AS table_name, row_id, 'incident_no' AS column_name FROM incident WHERE incident_no IS NULL
UNION SELECT 'incident', row_id, 'place' FROM incident WHERE place IS NULL
UNION SELECT 'field_agent', row_id, 'competence' FROM field_agent WHERE competence IS NULL
UNION SELECT 'field_agent', row_id, 'specialty' FROM field_agent WHERE specialty IS NULL
