-- uses: operation_rows
-- Each null-free reference of each distinct row of the model, as a list of texts.
WITH children AS (
    SELECT * FROM operation_rows
    UNION ALL BY NAME SELECT 'agent_equipment' AS table_name, * FROM agent_equipment
    UNION ALL BY NAME SELECT 'final_report' AS table_name, * FROM final_report
)
SELECT DISTINCT * FROM (
    SELECT table_name, row_id, 'incident' AS parent_table, [incident_name] AS key FROM children
    UNION ALL SELECT table_name, row_id, 'equipment', [item_name, item_no::VARCHAR] FROM children
    UNION ALL SELECT table_name, row_id, 'field_agent', [agent_letter, agent_no::VARCHAR] FROM children
    UNION ALL SELECT table_name, row_id, 'team_leader', [leader_letter, leader_no::VARCHAR] FROM children
    UNION ALL SELECT 'equipment', row_id, 'equipment_type', [type_code::VARCHAR, ordinal::VARCHAR] FROM equipment
)
WHERE list_count(key) = len(key)
