-- uses: operation_rows
-- One row per completed operation.
SELECT operation, start_date, (min(success) = 1) IS TRUE AS succeeded, max(end_date) AS last_end
FROM operation_rows WHERE in_operation AND status = 'completed'
GROUP BY ALL
