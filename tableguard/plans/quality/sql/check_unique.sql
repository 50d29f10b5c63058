SELECT *, count(*) OVER holders AS n_holders, count(DISTINCT incident_name) OVER holders AS n_names
FROM (SELECT DISTINCT row_id, incident_no, incident_name FROM incident WHERE incident_no IS NOT NULL)
WINDOW holders AS (PARTITION BY incident_no)
QUALIFY n_holders > 1
