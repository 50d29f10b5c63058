-- uses: operation_rows
SELECT DISTINCT table_name, row_id,
       strftime(start_date, '%U')::INT AS start_week,
       strftime(end_date, '%U')::INT AS end_week,
       if(end_week - start_week > 5, start_date + 35, end_date) AS end_by_week,
       if(end_date - start_date > 35, start_date + 35, end_date) AS end_by_days
FROM operation_rows
