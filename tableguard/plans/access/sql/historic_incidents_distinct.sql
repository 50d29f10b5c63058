SELECT incident_name FROM incident WHERE incident_name IS NOT NULL
INTERSECT
SELECT incident_name FROM operation_completed
