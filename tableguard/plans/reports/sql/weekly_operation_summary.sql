-- uses: completed_operations
SELECT year(start_date)::INT AS start_year, strftime(start_date, '%U')::INT AS start_week, count(*) AS n_operations,
       count(*) FILTER (succeeded) AS n_successful, count(*) FILTER (last_end - start_date > 35) AS n_overran
FROM completed_operations GROUP BY ALL
