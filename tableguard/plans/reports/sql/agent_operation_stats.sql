-- uses: operation_rows
SELECT agent_letter, agent_no, count(operation) AS n_total,
       count(*) FILTER (completed) AS n_completed, count(*) FILTER (lowest = 1) AS n_successful
FROM (SELECT DISTINCT agent_letter, agent_no FROM field_agent WHERE agent_letter IS NOT NULL AND agent_no IS NOT NULL)
LEFT JOIN (
    SELECT agent_letter, agent_no, operation, bool_or(status = 'completed') AS completed, min(success) AS lowest
    FROM operation_rows WHERE in_operation GROUP BY ALL
) USING (agent_letter, agent_no)
GROUP BY ALL
