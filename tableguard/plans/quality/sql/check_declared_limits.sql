-- uses: operation_rows, column_limits
WITH every_row AS (
    SELECT * FROM operation_rows
    UNION ALL BY NAME SELECT 'team_leader' AS table_name, * FROM team_leader
    UNION ALL BY NAME SELECT 'field_agent' AS table_name, * FROM field_agent
    UNION ALL BY NAME SELECT 'equipment_type' AS table_name, * FROM equipment_type
    UNION ALL BY NAME SELECT 'incident' AS table_name, * FROM incident
    UNION ALL BY NAME SELECT 'equipment' AS table_name, * FROM equipment
    UNION ALL BY NAME SELECT 'agent_equipment' AS table_name, * FROM agent_equipment
    UNION ALL BY NAME SELECT 'final_report' AS table_name, * FROM final_report
),
measures AS (
    UNPIVOT (
        SELECT table_name, row_id,
               COLUMNS(['leader_no', 'agent_no', 'ordinal', 'success', 'type_code', 'item_no'])::BIGINT,
               length(COLUMNS([
                   'leader_letter', 'agent_letter', 'code_name', 'type_name', 'item_name', 'first_name', 'last_name',
                   'actor', 'report_comment', 'competence', 'specialty', 'incident_name', 'place', 'description',
                   'title', 'operation_type'
               ]))
        FROM every_row
    ) ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE measured
)
SELECT DISTINCT table_name, row_id, column_name, measured
FROM measures JOIN column_limits USING (column_name)
WHERE measured NOT BETWEEN low AND high
