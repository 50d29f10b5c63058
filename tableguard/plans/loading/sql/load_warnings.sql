-- uses: load_verdicts, failed_checks
SELECT table_name, check_name, count(*) AS n_rows, min(row_id) AS first_row_id
FROM failed_checks JOIN load_verdicts USING (table_name, row_id)
WHERE after_repair AND NOT is_strict AND verdict = 'accepted'
GROUP BY ALL
