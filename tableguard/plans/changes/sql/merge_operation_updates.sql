-- uses: typed_requests, stored_operation_rows
WITH updates AS (
    SELECT * FROM typed_requests AS u
    WHERE verb = 'update' AND target_table = 'operation_ongoing' AND conforms
      AND (leader_letter IS NULL OR leader_no IS NULL
           OR EXISTS (FROM team_leader WHERE leader_letter = u.leader_letter AND leader_no = u.leader_no))
)
SELECT s.row_id,
       coalesce(arg_max([u.end_date], u.row_id) FILTER (list_contains(named, 'end_date')), [s.end_date])[1] AS end_date,
       coalesce(arg_max([u.leader_letter], u.row_id) FILTER (list_contains(named, 'leader_letter')),
                [s.leader_letter])[1] AS leader_letter,
       coalesce(arg_max([u.leader_no], u.row_id) FILTER (list_contains(named, 'leader_no')),
                [s.leader_no])[1] AS leader_no,
       count(u.row_id) AS n_updates
FROM stored_operation_rows AS s
LEFT JOIN updates AS u
    USING (code_name, operation_type, start_date, incident_name, item_name, item_no, agent_letter, agent_no)
WHERE status = 'ongoing'
GROUP BY s.row_id, s.end_date, s.leader_letter, s.leader_no
