-- uses: publish_agent_role
SELECT * FROM publish_agent_role WHERE dataset = 'final_report'
UNION ALL SELECT 'leader_stats', 'leader_letter,n_successful,n_operations,success_share', count(*) FROM team_leader
UNION ALL SELECT 'equipment_type', 'type_code,ordinal,type_name', count(*) FROM equipment_type
UNION ALL SELECT 'incident', 'incident_name,incident_no,place', count(DISTINCT row_id) FROM incident
UNION ALL SELECT 'equipment', 'item_name,item_no,description,type_code,ordinal', count(DISTINCT row_id) FROM equipment
UNION ALL
SELECT 'agent_equipment', 'item_name,item_no,agent_letter,agent_no', count(DISTINCT row_id) FROM agent_equipment
UNION ALL
SELECT 'field_agent', 'agent_letter,agent_no,salary,first_name,last_name,competence,specialty', count(*)
FROM field_agent
UNION ALL
SELECT 'operation_ongoing',
       'code_name,operation_type,start_date,end_date,incident_name,'
           || 'leader_letter,leader_no,item_name,item_no,agent_letter,agent_no',
       count(DISTINCT row_id)
FROM operation_ongoing
UNION ALL
SELECT 'operation_completed',
       'code_name,operation_type,start_date,end_date,incident_name,success,'
           || 'leader_letter,leader_no,item_name,item_no,agent_letter,agent_no',
       count(DISTINCT row_id)
FROM operation_completed
