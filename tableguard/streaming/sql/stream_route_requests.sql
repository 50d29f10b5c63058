-- uses: typed_requests
WITH needed AS (
    SELECT unnest(tables) AS target_table, names FROM (VALUES
        (['team_leader'], ['leader_letter', 'leader_no']),
        (['field_agent'], ['agent_letter', 'agent_no', 'competence', 'specialty']),
        (['equipment_type'], ['type_code', 'ordinal']),
        (['incident'], ['incident_name', 'incident_no', 'place']),
        (['equipment'], ['item_name', 'item_no']),
        (['agent_equipment'], ['item_name', 'item_no', 'agent_letter', 'agent_no']),
        (['operation_ongoing', 'operation_completed'], ['code_name', 'operation_type', 'start_date', 'incident_name',
                                                        'item_name', 'item_no', 'agent_letter', 'agent_no']),
        (['final_report'], ['report_date', 'title'])
    ) AS required(tables, names)
)
SELECT target_table,
       CASE WHEN names IS NULL THEN 'unknown_table'
            WHEN NOT conforms THEN 'malformed'
            WHEN list_count([cell[name] FOR name IN names]) < len(names) THEN 'missing'
            ELSE 'routed' END AS outcome,
       count(*) AS n_requests
FROM typed_requests LEFT JOIN needed USING (target_table)
WHERE verb = 'insert'
GROUP BY ALL
