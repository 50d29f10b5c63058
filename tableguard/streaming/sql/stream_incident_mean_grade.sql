-- uses: grade_summary
SELECT incident_no, n_observations, mean_grade, last_observed_at FROM grade_summary
