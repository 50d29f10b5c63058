-- uses: load_verdicts, lost_references
SELECT row_id, verdict = 'accepted' AS accepted,
       concat_ws(',',
           if(over_limit, 'limit', NULL),
           if(lacks_value, 'missing', NULL),
           if(list_contains(lacking, 'field_agent'), 'no_agent', NULL),
           if(list_contains(lacking, 'team_leader'), 'no_leader', NULL),
           if(list_contains(lacking, 'incident'), 'no_incident', NULL),
           if(verdict = 'duplicate', 'duplicate', NULL)) AS reasons
FROM load_verdicts
JOIN row_faults USING (table_name, row_id)
LEFT JOIN (SELECT table_name, row_id, list(parent_table) AS lacking FROM lost_references GROUP BY ALL)
    USING (table_name, row_id)
WHERE table_name = 'final_report' AND NOT is_strict
