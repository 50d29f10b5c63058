SELECT DISTINCT user_name, favourite.*
FROM agent_equipment AS favourite JOIN field_agent USING (agent_letter, agent_no)
WHERE user_name IS NOT NULL
