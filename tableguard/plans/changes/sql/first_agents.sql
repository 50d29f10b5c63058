-- The first row of each null-free agent key, with the default salary filled in.
SELECT * REPLACE (coalesce(salary, 13000) AS salary) FROM field_agent
WHERE agent_letter IS NOT NULL AND agent_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agent_letter, agent_no ORDER BY row_id) = 1
