-- uses: row_faults, check_foreign_key, clamp_end_date
SELECT row_id, end_by_week AS end_date,
       coalesce(fault, if(row_id > min(row_id) OVER (PARTITION BY key, fault), 'duplicate', 'accepted')) AS verdict
FROM (
    SELECT *, CASE
        WHEN over_limit THEN 'limit'
        WHEN lacks_value THEN 'missing'
        WHEN EXISTS (FROM check_foreign_key WHERE table_name = f.table_name AND row_id = f.row_id) THEN 'orphan'
    END AS fault
    FROM row_faults AS f WHERE table_name = 'operation_ongoing'
)
JOIN clamp_end_date USING (table_name, row_id)
