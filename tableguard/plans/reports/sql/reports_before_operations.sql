SELECT DISTINCT row_id, if(first_start IS NULL, 'no_operation', 'too_early') AS finding, first_start,
       (first_start - report_date)::INT AS days_early
FROM final_report
LEFT JOIN (
    SELECT incident_name, agent_letter, agent_no, min(start_date) AS first_start FROM operation_completed GROUP BY ALL
) USING (incident_name, agent_letter, agent_no)
WHERE report_date || incident_name || agent_letter || agent_no IS NOT NULL
  AND (first_start IS NULL OR report_date < first_start)
