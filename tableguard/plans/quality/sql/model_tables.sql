SELECT unnest([
    'team_leader', 'field_agent', 'equipment_type', 'incident', 'equipment', 'agent_equipment',
    'operation_ongoing', 'operation_completed', 'final_report'
]) AS table_name
