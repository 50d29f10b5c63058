-- uses: historic_incidents_distinct
SELECT incident_name FROM historic_incidents_distinct
