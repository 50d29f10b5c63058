-- uses: typed_requests
SELECT row_id, code_name, operation_type, start_date, end_date, incident_name, success::TINYINT AS success,
       leader_letter, leader_no::TINYINT AS leader_no, item_name, item_no::SMALLINT AS item_no,
       agent_letter, agent_no::TINYINT AS agent_no,
       if(well_formed, coalesce(array_to_string([
           name FOR name IN ['code_name', 'operation_type', 'start_date', 'end_date', 'incident_name', 'success',
                             'leader_letter', 'leader_no', 'item_name', 'item_no', 'agent_letter', 'agent_no']
           IF list_contains(invalid, name)
       ], ','), ''), 'cells') AS bad_columns
FROM typed_requests WHERE verb = 'insert' AND target_table = 'operation_completed'
