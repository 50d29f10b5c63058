SELECT agent_letter, agent_no,
       sign(total) * least(999, (200 * abs(total) + known) // (2 * known)) || ' %' AS success_label, n_operations
FROM (
    SELECT min(agent_letter) AS agent_letter, agent_no,
           sum(success) AS total, count(success) AS known, count(code_name) AS n_operations
    FROM operation_completed WHERE agent_no IS NOT NULL GROUP BY agent_no
)
