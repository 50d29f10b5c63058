-- uses: model_tables, row_faults, check_foreign_key, check_primary_key
WITH repeats AS (
    SELECT table_name, row_id FROM check_primary_key WHERE first_row_id < row_id
    UNION
    SELECT 'incident', row_id FROM incident WHERE incident_no IS NOT NULL
    QUALIFY row_id > min(row_id) OVER (PARTITION BY incident_no)
),
flagged AS (
    SELECT *,
           EXISTS (FROM check_foreign_key WHERE table_name = f.table_name AND row_id = f.row_id) AS is_orphan,
           EXISTS (FROM repeats WHERE table_name = f.table_name AND row_id = f.row_id) AS is_repeat
    FROM row_faults AS f
)
SELECT table_name, count(row_id) AS n_rows,
       count(*) FILTER (over_limit) AS n_limit,
       count(*) FILTER (lacks_value) AS n_missing,
       count(*) FILTER (fails_as_given) AS n_check,
       count(*) FILTER (is_orphan) AS n_orphan,
       count(*) FILTER (is_repeat) AS n_repeated,
       count(*) FILTER (NOT (over_limit OR lacks_value OR fails_as_given OR is_orphan OR is_repeat)) AS n_clean
FROM model_tables LEFT JOIN flagged USING (table_name)
GROUP BY ALL
