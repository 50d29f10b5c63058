-- uses: request_cells
-- One row per distinct request: whether it conforms, the names it gives, and its valid texts by name.
WITH operation AS (
    SELECT ['code_name', 'operation_type', 'start_date', 'end_date', 'incident_name', 'leader_letter', 'leader_no',
            'item_name', 'item_no', 'agent_letter', 'agent_no'] AS names
),
declared(target_table, names) AS (
    VALUES
        ('team_leader', ['leader_letter', 'leader_no', 'salary', 'first_name', 'last_name', 'n_successful',
                         'n_operations', 'success_share']),
        ('field_agent', ['agent_letter', 'agent_no', 'salary', 'first_name', 'last_name', 'competence', 'specialty']),
        ('equipment_type', ['type_code', 'ordinal', 'type_name']),
        ('incident', ['incident_name', 'incident_no', 'place']),
        ('equipment', ['item_name', 'item_no', 'description', 'type_code', 'ordinal']),
        ('agent_equipment', ['item_name', 'item_no', 'agent_letter', 'agent_no']),
        ('operation_ongoing', (SELECT names FROM operation)),
        ('operation_completed', (SELECT list_append(names, 'success') FROM operation)),
        ('final_report', ['report_date', 'title', 'n_lines', 'report_comment', 'agent_letter', 'agent_no',
                          'leader_letter', 'leader_no', 'incident_name', 'report_type', 'n_follow_ups'])
),
shaped AS (
    SELECT DISTINCT * EXCLUDE (cells, names), [cell.col_name FOR cell IN cells] AS named,
           (names IS NOT NULL
               AND len(list_intersect(named, if(verb = 'raise', ['percent', 'below'], names))) = len(cells)
           ) IS TRUE AS well_formed
    FROM write_request LEFT JOIN declared USING (target_table)
),
valued AS (
    SELECT row_id,
           map(list(col_name), list(if(is_valid, col_text, NULL))) AS cell,
           list(col_name) FILTER (NOT is_valid) AS invalid
    FROM request_cells WHERE row_id IN (SELECT row_id FROM shaped WHERE well_formed)
    GROUP BY row_id
)
SELECT *, well_formed AND invalid IS NULL AS conforms,
       cell['code_name'] AS code_name, cell['operation_type'] AS operation_type,
       cell['start_date']::DATE AS start_date, cell['end_date']::DATE AS end_date,
       cell['incident_name'] AS incident_name, cell['success']::INT AS success,
       cell['leader_letter'] AS leader_letter, cell['leader_no']::BIGINT AS leader_no,
       cell['item_name'] AS item_name, cell['item_no']::BIGINT AS item_no,
       cell['agent_letter'] AS agent_letter, cell['agent_no']::BIGINT AS agent_no
FROM shaped LEFT JOIN valued USING (row_id)
