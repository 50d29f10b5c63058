-- uses: operation_rows
SELECT leader_letter, leader_no, count(operation) AS n_total,
       count(*) FILTER (completed) AS n_completed, count(*) FILTER (lowest = 1) AS n_successful,
       ((200 * n_successful + n_completed) // nullif(2 * n_completed, 0) * 0.01)::DECIMAL(3, 2) AS success_share
FROM (
    SELECT DISTINCT leader_letter, leader_no FROM team_leader WHERE leader_letter IS NOT NULL AND leader_no IS NOT NULL
)
LEFT JOIN (
    SELECT leader_letter, leader_no, operation, bool_or(status = 'completed') AS completed, min(success) AS lowest
    FROM operation_rows WHERE in_operation GROUP BY ALL
) USING (leader_letter, leader_no)
GROUP BY leader_letter, leader_no
