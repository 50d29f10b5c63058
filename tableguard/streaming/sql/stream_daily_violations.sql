-- uses: operation_rows
SELECT entered_at::DATE AS entry_day, count(*) AS n_rows,
       count(*) FILTER (NOT in_operation OR item || agent IS NULL) AS n_null_key,
       count(*) FILTER (NOT regexp_full_match(code_name, '[A-Z][0-9][0-9]')) AS n_bad_code,
       count(*) FILTER (end_date <= start_date) AS n_bad_dates,
       count(*) FILTER (end_date - start_date > 35) AS n_too_long
FROM (SELECT DISTINCT * FROM operation_rows WHERE status = 'completed')
GROUP BY ALL
