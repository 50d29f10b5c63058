-- uses: load_verdicts, clamp_end_date
SELECT table_name, row_id, end_by_week AS end_date, verdict
FROM clamp_end_date JOIN load_verdicts USING (table_name, row_id)
WHERE NOT is_strict
