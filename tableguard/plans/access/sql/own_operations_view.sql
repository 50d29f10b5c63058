-- uses: operation_rows
WITH logins AS (
    SELECT DISTINCT user_name, agent_letter || '/' || agent_no AS agent FROM field_agent WHERE user_name IS NOT NULL
),
favourites AS (
    SELECT DISTINCT user_name, item_name || '/' || item_no AS item
    FROM agent_equipment JOIN logins ON agent = agent_letter || '/' || agent_no
),
visible AS (SELECT DISTINCT user_name, operation FROM operation_rows JOIN logins USING (agent) WHERE in_operation)
SELECT user_name, code_name, operation_type, start_date, incident_name, min(status) AS status,
       count(DISTINCT item) FILTER (is_own) AS n_items,
       count(DISTINCT item) FILTER (is_own AND is_favourite) AS n_favourite_items,
       count(DISTINCT agent) FILTER (is_own IS NULL) AS n_teammates
FROM visible JOIN operation_rows USING (operation)
LEFT JOIN (SELECT *, true AS is_own FROM logins) USING (user_name, agent)
LEFT JOIN (SELECT *, true AS is_favourite FROM favourites) USING (user_name, item)
GROUP BY user_name, code_name, operation_type, start_date, incident_name
