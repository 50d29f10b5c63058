-- uses: operation_rows
SELECT status, code_name, operation_type, start_date, end_date, incident_name, success,
       leader_letter, leader_no, item_name, item_no, agent_letter, agent_no
FROM operation_rows
