-- uses: row_faults, row_references, clamp_end_date
WITH parents AS (
    SELECT table_name AS parent_table, key FROM row_faults
    WHERE table_name IN ('incident', 'equipment') OR NOT (over_limit OR lacks_value)
),
screened AS (
    SELECT *, CASE WHEN over_limit THEN 'limit' WHEN lacks_value THEN 'missing' WHEN is_orphan THEN 'orphan' END AS fault
    FROM row_faults LEFT JOIN (
        SELECT DISTINCT table_name, row_id, true AS is_orphan
        FROM row_references ANTI JOIN parents USING (parent_table, key)
    ) USING (table_name, row_id)
    WHERE table_name IN ('team_leader', 'field_agent', 'operation_completed')
),
salaries AS (
    SELECT 'team_leader' AS table_name, row_id, coalesce(salary, 13000) AS pay FROM team_leader
    UNION SELECT 'field_agent', row_id, coalesce(salary, 13000) FROM field_agent
)
SELECT table_name, row_id,
       coalesce(fault, if(row_id > min(row_id) OVER (PARTITION BY table_name, key, fault), 'duplicate', 'accepted'))
           AS verdict,
       if(verdict = 'accepted', pay, NULL) AS salary,
       if(verdict = 'accepted', end_by_week, NULL) AS end_date
FROM screened LEFT JOIN salaries USING (table_name, row_id) LEFT JOIN clamp_end_date USING (table_name, row_id)
