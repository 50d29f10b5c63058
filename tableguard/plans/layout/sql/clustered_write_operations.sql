SELECT coalesce(strftime(end_date, '%Y-%m'), 'none') AS end_month, count(*) AS n_rows,
       min(end_date) AS first_end, max(end_date) AS last_end
FROM operation_completed GROUP BY ALL
