-- uses: operation_rows
WITH counted AS (
    SELECT * FROM operation_rows WHERE in_operation QUALIFY status = min(status) OVER (PARTITION BY operation)
)
SELECT code_name, operation_type, start_date, incident_name, status,
       first(end_date ORDER BY row_id) AS end_date,
       first(leader_letter ORDER BY row_id) AS leader_letter,
       first(leader_no ORDER BY row_id) AS leader_no,
       min(success) AS success, count(DISTINCT agent) AS n_agents, count(DISTINCT item) AS n_items,
       count(DISTINCT (end_date, leader_letter, leader_no, success)) > 1 AS conflicting
FROM counted GROUP BY ALL
