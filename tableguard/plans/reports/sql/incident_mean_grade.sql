-- uses: grade_summary
SELECT incident_no, incident_name, coalesce(n_observations, 0) AS n_observations, coalesce(n_graded, 0) AS n_graded,
       mean_grade
FROM incident LEFT JOIN grade_summary USING (incident_no)
WHERE incident_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_no ORDER BY row_id) = 1
