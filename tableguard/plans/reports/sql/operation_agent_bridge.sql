-- uses: operation_rows
SELECT DISTINCT code_name, operation_type, start_date, incident_name, agent_letter, agent_no
FROM operation_rows WHERE in_operation AND agent IS NOT NULL
