-- uses: first_agents, first_items, first_types
SELECT DISTINCT agent_letter, agent_no, item_name, item_no, specialty, description, type_code, ordinal, type_name
FROM agent_equipment
JOIN first_agents USING (agent_letter, agent_no)
JOIN first_items USING (item_name, item_no)
LEFT JOIN first_types USING (type_code, ordinal)
