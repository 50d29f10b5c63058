-- uses: row_keys
SELECT table_name, row_id, 'repeated' AS problem,
       count(*) OVER holders AS n_holders, min(row_id) OVER holders AS first_row_id
FROM row_keys WHERE NOT has_null
WINDOW holders AS (PARTITION BY table_name, key)
QUALIFY n_holders > 1
UNION ALL
SELECT table_name, row_id, 'null_key', NULL, NULL FROM row_keys WHERE has_null
