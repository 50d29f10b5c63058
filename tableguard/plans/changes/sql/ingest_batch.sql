-- uses: typed_requests, row_keys
WITH batch AS (
    SELECT *, [code_name, operation_type, start_date::VARCHAR, incident_name,
               item_name, item_no::VARCHAR, agent_letter, agent_no::VARCHAR] AS key
    FROM typed_requests WHERE verb = 'insert' AND target_table IN ('operation_ongoing', 'operation_completed')
),
screened AS (
    SELECT *, CASE
        WHEN NOT conforms THEN 'malformed'
        WHEN list_count(key) < 8 THEN 'missing'
        WHEN NOT EXISTS (FROM incident WHERE incident_name = b.incident_name)
            OR NOT EXISTS (FROM equipment WHERE item_name = b.item_name AND item_no = b.item_no)
            OR NOT EXISTS (FROM field_agent WHERE agent_letter = b.agent_letter AND agent_no = b.agent_no)
            OR (leader_letter IS NOT NULL AND leader_no IS NOT NULL
                AND NOT EXISTS (FROM team_leader WHERE leader_letter = b.leader_letter AND leader_no = b.leader_no))
            THEN 'orphan'
        WHEN EXISTS (FROM row_keys WHERE table_name = b.target_table AND key = b.key) THEN 'stored'
    END AS fault
    FROM batch AS b
)
SELECT row_id, target_table,
       coalesce(fault, if(row_id > min(row_id) OVER (PARTITION BY target_table, key, fault), 'duplicate', 'accepted'))
           AS verdict,
       CASE WHEN verdict != 'accepted' THEN NULL
            WHEN strftime(end_date, '%U')::INT - strftime(start_date, '%U')::INT > 5 THEN start_date + 35
            ELSE end_date END AS end_date
FROM screened
