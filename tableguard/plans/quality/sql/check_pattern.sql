-- uses: operation_rows
SELECT DISTINCT table_name, row_id, code_name FROM operation_rows
WHERE NOT regexp_full_match(code_name, '[A-Z][0-9][0-9]')
