SELECT DISTINCT row_id, actor, actor_role, verb, target_table FROM write_request
WHERE NOT CASE actor_role
    WHEN 'owner' THEN true
    WHEN 'agent' THEN verb = 'insert' AND target_table = 'final_report'
    WHEN 'leader' THEN CASE target_table
        WHEN 'field_agent' THEN verb = 'update'
        WHEN 'final_report' THEN verb = 'insert'
        ELSE verb IN ('insert', 'update') AND target_table IN (
            'operation_ongoing', 'operation_completed', 'incident', 'equipment', 'equipment_type', 'agent_equipment')
    END
    ELSE false
END
