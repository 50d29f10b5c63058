-- uses: load_verdicts
WITH stored AS (SELECT table_name, row_id FROM load_verdicts WHERE NOT is_strict AND verdict = 'accepted'),
agents AS (
    SELECT agent_letter, agent_no, coalesce(salary, 13000) AS salary FROM field_agent
    WHERE row_id IN (SELECT row_id FROM stored WHERE table_name = 'field_agent')
),
work AS (
    SELECT agent_no, count(*) AS n_rows, sum(success) AS total, count(success) AS known
    FROM (SELECT DISTINCT * FROM operation_completed)
    WHERE row_id IN (SELECT row_id FROM stored WHERE table_name = 'operation_completed')
    GROUP BY agent_no
)
SELECT agent_letter, agent_no,
       if(salary < 60000, round(salary * 1.10), salary)::BIGINT AS salary,
       coalesce(n_rows, 0) AS n_operations,
       sign(total) * least(999, (200 * abs(total) + known) // (2 * known)) || ' %' AS success_label
FROM agents LEFT JOIN work USING (agent_no)
