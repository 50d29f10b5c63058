-- uses: operation_rows
WITH counted AS (
    FROM operation_rows WHERE in_operation QUALIFY status = min(status) OVER (PARTITION BY operation)
),
bookings AS (
    SELECT DISTINCT operation, item_name, item_no, start_date,
           coalesce(max(end_date) OVER (PARTITION BY operation), start_date + 35) AS until
    FROM counted QUALIFY item IS NOT NULL AND until > start_date
),
days AS (
    SELECT item_name, item_no, start_date + later::INT AS day, count(*) AS busy
    FROM (SELECT *, unnest(range(until - start_date)) AS later FROM bookings)
    GROUP BY ALL
)
SELECT item_name, item_no, n_operations, count(*) AS days_used, count(*) FILTER (busy > 1) AS days_double_booked,
       max(busy) AS peak_operations, first(day ORDER BY busy DESC, day) AS peak_date
FROM days JOIN (SELECT item_name, item_no, count(*) AS n_operations FROM bookings GROUP BY ALL) USING (item_name, item_no)
GROUP BY item_name, item_no, n_operations
