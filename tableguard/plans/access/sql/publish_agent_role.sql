SELECT 'final_report' AS dataset,
       'report_date,title,n_lines,report_comment,agent_letter,agent_no,leader_letter,leader_no,'
           || 'incident_name,report_type,n_follow_ups' AS column_names,
       count(DISTINCT row_id) AS n_rows
FROM final_report
UNION ALL SELECT 'leader_names', 'leader_letter', count(*) FROM team_leader
UNION ALL
SELECT 'operation_history', 'code_name,operation_type,start_date,incident_name,end_date,success,leader_letter',
       count(DISTINCT row_id)
FROM operation_completed
UNION ALL
SELECT 'historic_incidents', 'incident_name,operation_incident_name', count(DISTINCT row_id)
FROM operation_completed SEMI JOIN incident USING (incident_name)
