-- uses: completed_operations
WITH crew AS (
    SELECT DISTINCT operation, agent_letter, agent_no FROM operation_rows
    WHERE status = 'completed' AND agent IS NOT NULL
)
SELECT a.agent_letter AS first_letter, a.agent_no AS first_no, b.agent_letter AS second_letter, b.agent_no AS second_no,
       count(*) AS n_operations, count(*) FILTER (succeeded) AS n_successful
FROM completed_operations JOIN crew AS a USING (operation) JOIN crew AS b USING (operation)
WHERE (a.agent_letter, a.agent_no) < (b.agent_letter, b.agent_no)
GROUP BY ALL
