SELECT table_name, row_id, column_name, bad_value, if(bad_value < low, 'low', 'high') AS side
FROM (
    SELECT 'equipment_type', row_id, 'ordinal', ordinal, 1, 15 FROM equipment_type
    UNION SELECT 'team_leader', row_id, 'salary', salary, 12000, 35000 FROM team_leader
    UNION SELECT 'field_agent', row_id, 'salary', salary, 12000, 25000 FROM field_agent
    UNION SELECT 'team_leader', row_id, 'n_successful', n_successful, 0, NULL FROM team_leader
    UNION SELECT 'final_report', row_id, 'n_follow_ups', n_follow_ups, 0, NULL FROM final_report
) AS tested(table_name, row_id, column_name, bad_value, low, high)
WHERE bad_value < low OR bad_value > high
