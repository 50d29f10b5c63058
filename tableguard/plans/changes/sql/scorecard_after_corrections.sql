-- uses: typed_requests, stored_operation_rows
WITH corrections AS (
    SELECT * FROM typed_requests
    WHERE verb = 'update' AND target_table = 'operation_completed' AND conforms AND list_contains(named, 'success')
),
corrected AS (
    SELECT agent_letter, agent_no, s.success AS old, if(c.row_id IS NULL, s.success, c.success) AS new
    FROM stored_operation_rows AS s
    LEFT JOIN corrections AS c
        USING (code_name, operation_type, start_date, incident_name, item_name, item_no, agent_letter, agent_no)
    WHERE status = 'completed'
    QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY c.row_id DESC) = 1
)
SELECT agent_letter, agent_no, count(*) AS n_operations, count(*) FILTER (old IS DISTINCT FROM new) AS n_changed,
       sign(sum(old)) * least(999, (200 * abs(sum(old)) + count(old)) // (2 * count(old))) || ' %' AS label_before,
       sign(sum(new)) * least(999, (200 * abs(sum(new)) + count(new)) // (2 * count(new))) || ' %' AS label_after
FROM corrected GROUP BY ALL
