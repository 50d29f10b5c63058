-- uses: first_items, first_types, completed_operations
SELECT type_code, ordinal, type_name, count(DISTINCT item_name || '/' || item_no) AS n_items,
       count(DISTINCT operation) AS n_operations, count(DISTINCT operation) FILTER (succeeded) AS n_successful
FROM first_types
LEFT JOIN first_items USING (type_code, ordinal)
LEFT JOIN (
    SELECT operation, succeeded, item_name, item_no FROM operation_rows JOIN completed_operations USING (operation)
    WHERE status = 'completed'
) USING (item_name, item_no)
GROUP BY ALL
