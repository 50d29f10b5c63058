SELECT incident_name, incident_name AS operation_incident_name FROM operation_completed
WHERE incident_name IN (SELECT incident_name FROM incident)
