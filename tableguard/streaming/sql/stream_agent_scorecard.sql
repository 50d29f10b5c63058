SELECT agent_letter, agent_no,
       sign(total) * least(999, (200 * abs(total) + known) // (2 * known)) || ' %' AS success_label, n_operations
FROM (
    SELECT agent_letter, agent_no, sum(success) AS total, count(success) AS known, count(code_name) AS n_operations
    FROM (SELECT DISTINCT * FROM operation_completed)
    WHERE agent_letter IS NOT NULL AND agent_no IS NOT NULL GROUP BY ALL
)
