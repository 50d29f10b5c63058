SELECT incident_name, rtrim(lower(incident_name), ' ') AS folded_name, n_rows,
       arg_min(incident_name, first_row_id) OVER (PARTITION BY folded_name) AS first_spelling
FROM (
    SELECT incident_name, count(DISTINCT row_id) AS n_rows, min(row_id) AS first_row_id
    FROM incident WHERE incident_name IS NOT NULL GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
