-- uses: operation_rows
SELECT table_name, row_id, column_name, bad_value
FROM (
    SELECT 'team_leader', row_id, 'leader_no', leader_no, 0 FROM team_leader
    UNION SELECT 'field_agent', row_id, 'agent_no', agent_no, 1 FROM field_agent
    UNION SELECT table_name, row_id, 'leader_no', leader_no, 0 FROM operation_rows
    UNION SELECT table_name, row_id, 'agent_no', agent_no, 1 FROM operation_rows
) AS tested(table_name, row_id, column_name, bad_value, low)
WHERE bad_value < low OR bad_value > 99 OR bad_value = 13
