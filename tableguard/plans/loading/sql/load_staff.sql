-- uses: load_verdicts
SELECT table_name, row_id, letter, staff_no, coalesce(salary, 13000) AS salary, verdict, fails_after_repair AS warned
FROM (
    SELECT 'team_leader' AS table_name, row_id, leader_letter AS letter, leader_no AS staff_no, salary FROM team_leader
    UNION ALL SELECT 'field_agent', row_id, agent_letter, agent_no, salary FROM field_agent
)
JOIN load_verdicts USING (table_name, row_id)
JOIN row_faults USING (table_name, row_id)
WHERE NOT is_strict
