SELECT code_name, operation_type, start_date, incident_name, end_date, success, leader_letter FROM operation_completed
