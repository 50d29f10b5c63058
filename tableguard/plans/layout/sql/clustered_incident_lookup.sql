SELECT incident_no, row_id IS NOT NULL AS found, incident_name, place
FROM (SELECT DISTINCT incident_no FROM observation WHERE incident_no IS NOT NULL)
LEFT JOIN incident USING (incident_no)
QUALIFY row_number() OVER (PARTITION BY incident_no ORDER BY row_id) = 1
