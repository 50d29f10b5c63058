-- uses: operation_rows
SELECT *, (
    SELECT arg_min(incident_name, row_id) FROM incident
    WHERE rtrim(lower(incident.incident_name), ' ') = rtrim(lower(wanted.incident_name), ' ')
) AS suggested_name
FROM (
    SELECT incident_name,
           count(*) FILTER (table_name != 'final_report') AS n_operation_rows,
           count(*) FILTER (table_name = 'final_report') AS n_report_rows
    FROM (
        SELECT table_name, row_id, incident_name FROM operation_rows
        UNION SELECT 'final_report', row_id, incident_name FROM final_report
    ) ANTI JOIN incident USING (incident_name)
    WHERE incident_name IS NOT NULL
    GROUP BY ALL
) AS wanted
