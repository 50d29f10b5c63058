-- uses: operation_rows, grade_summary
SELECT incident_name, incident_no, place, coalesce(n_completed, 0) AS n_completed,
       coalesce(n_operations - n_completed, 0) AS n_ongoing, coalesce(n_agents, 0) AS n_agents, first_start,
       coalesce(n_reports, 0) AS n_reports, mean_grade
FROM incident
LEFT JOIN (
    SELECT incident_name, count(DISTINCT operation) AS n_operations,
           count(DISTINCT operation) FILTER (status = 'completed') AS n_completed,
           count(DISTINCT agent) AS n_agents, min(start_date) AS first_start
    FROM operation_rows WHERE in_operation GROUP BY ALL
) USING (incident_name)
LEFT JOIN (SELECT incident_name, count(DISTINCT report_date || title) AS n_reports FROM final_report GROUP BY ALL)
    USING (incident_name)
LEFT JOIN grade_summary USING (incident_no)
WHERE incident_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_name ORDER BY row_id) = 1
