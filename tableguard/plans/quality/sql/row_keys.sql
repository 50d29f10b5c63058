-- uses: operation_rows
-- The primary key of each distinct row of the model, as a list of texts.
SELECT DISTINCT *, list_count(key) < len(key) AS has_null
FROM (
    SELECT 'team_leader' AS table_name, row_id, [leader_letter, leader_no::VARCHAR] AS key FROM team_leader
    UNION ALL SELECT 'field_agent', row_id, [agent_letter, agent_no::VARCHAR] FROM field_agent
    UNION ALL SELECT 'equipment_type', row_id, [type_code::VARCHAR, ordinal::VARCHAR] FROM equipment_type
    UNION ALL SELECT 'incident', row_id, [incident_name] FROM incident
    UNION ALL SELECT 'equipment', row_id, [item_name, item_no::VARCHAR] FROM equipment
    UNION ALL SELECT 'final_report', row_id, [report_date::VARCHAR, title] FROM final_report
    UNION ALL
    SELECT 'agent_equipment', row_id, [item_name, item_no::VARCHAR, agent_letter, agent_no::VARCHAR]
    FROM agent_equipment
    UNION ALL
    SELECT table_name, row_id, operation || [item_name, item_no::VARCHAR, agent_letter, agent_no::VARCHAR]
    FROM operation_rows
)
