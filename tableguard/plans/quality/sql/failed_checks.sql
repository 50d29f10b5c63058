-- uses: check_range, check_range_excluding, check_denylist, check_pattern, check_allowed_values, clamp_end_date
-- Each check that a row fails as given, after its end date is capped, or both.
SELECT *, true AS as_given, true AS after_repair FROM (
    SELECT table_name, row_id,
           CASE column_name WHEN 'n_successful' THEN 'success_count' WHEN 'n_follow_ups' THEN 'follow_up_count'
                ELSE column_name END AS check_name
    FROM check_range
    UNION ALL SELECT table_name, row_id, 'number' FROM check_range_excluding WHERE table_name NOT LIKE 'operation%'
    UNION ALL SELECT table_name, row_id, 'banned_name' FROM check_denylist
    UNION ALL SELECT table_name, row_id, 'code_name' FROM check_pattern
    UNION ALL SELECT 'final_report', row_id, 'report_type' FROM check_allowed_values
)
UNION
SELECT table_name, row_id, 'date_order', end_date <= start_date, end_by_week <= start_date
FROM operation_rows JOIN clamp_end_date USING (table_name, row_id)
WHERE end_date <= start_date
