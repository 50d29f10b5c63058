SELECT row_number() OVER (
           ORDER BY end_date NULLS FIRST, code_name NULLS FIRST, operation_type NULLS FIRST, start_date NULLS FIRST,
                    incident_name NULLS FIRST, item_name NULLS FIRST, item_no NULLS FIRST,
                    agent_letter NULLS FIRST, agent_no NULLS FIRST, row_id
       ) AS sort_no, *
FROM (SELECT DISTINCT * EXCLUDE (entered_at) FROM operation_completed)
