-- uses: operation_rows
WITH matched AS (
    SELECT row_id, incident_no AS own_no, rtrim(lower(incident_name), ' ') AS folded,
           first_value(incident_name) OVER spellings AS new_name, first_value(incident_no) OVER spellings AS new_no
    FROM incident WHERE incident_name IS NOT NULL AND incident_no IS NOT NULL
    WINDOW spellings AS (PARTITION BY rtrim(lower(incident_name), ' ') ORDER BY row_id)
),
renamed AS (
    SELECT DISTINCT table_name, row_id, new_name, new_no, incident_name != new_name AS is_changed,
           [code_name, operation_type, start_date::VARCHAR, new_name,
            item_name, item_no::VARCHAR, agent_letter, agent_no::VARCHAR] AS key
    FROM (
        FROM operation_rows
        UNION ALL BY NAME SELECT 'final_report' AS table_name, row_id, incident_name FROM final_report
    )
    JOIN (SELECT DISTINCT folded, new_name, new_no FROM matched) ON folded = rtrim(lower(incident_name), ' ')
)
SELECT table_name, row_id, new_name AS incident_name, new_no AS incident_no,
       if(list_count(key) = 8 AND row_number() OVER (PARTITION BY table_name, key ORDER BY is_changed, row_id) > 1,
          'dropped', 'repointed') AS action
FROM renamed QUALIFY is_changed
UNION ALL
SELECT DISTINCT 'observation', observation.row_id, new_name, new_no, 'repointed'
FROM observation
JOIN (FROM matched QUALIFY row_id = min(row_id) OVER (PARTITION BY own_no)) ON own_no = incident_no
WHERE new_no != own_no
