-- uses: operation_rows
SELECT DISTINCT table_name, row_id, start_date, end_date,
       end_date <= start_date AS fails_calendar,
       year(end_date) < year(start_date)
           OR (year(end_date) = year(start_date) AND day(end_date) <= day(start_date)) AS fails_day_year
FROM operation_rows
WHERE fails_calendar OR fails_day_year
