-- uses: operation_rows
SELECT code_name, operation_type, start_date, incident_name,
       n_ongoing + n_completed - n_either AS n_shared,
       n_either - n_completed AS n_only_ongoing,
       n_either - n_ongoing AS n_only_completed
FROM (
    SELECT code_name, operation_type, start_date, incident_name,
           count(DISTINCT assignment) AS n_either,
           count(DISTINCT assignment) FILTER (status = 'ongoing') AS n_ongoing,
           count(DISTINCT assignment) FILTER (status = 'completed') AS n_completed
    FROM (SELECT *, if(item || agent IS NOT NULL, [item, agent], NULL) AS assignment FROM operation_rows)
    WHERE in_operation
    GROUP BY ALL HAVING count(DISTINCT status) = 2
)
