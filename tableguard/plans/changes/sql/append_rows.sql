-- uses: typed_requests
SELECT DISTINCT 'stored' AS origin, * EXCLUDE (entered_at) FROM final_report
UNION ALL
SELECT 'appended', row_id, cell['report_date']::DATE, cell['title'], cell['n_lines']::INT, cell['report_comment'],
       agent_letter, agent_no, leader_letter, leader_no, incident_name, cell['report_type'], cell['n_follow_ups']::INT
FROM typed_requests WHERE verb = 'insert' AND target_table = 'final_report' AND conforms
