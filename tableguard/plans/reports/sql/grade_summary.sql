-- The observations of each incident number, with an exact mean.
SELECT incident_no, count(*) AS n_observations, count(grade) AS n_graded,
       (sign(sum(grade)) * (((2000000 * abs(sum(grade)))::HUGEINT + count(grade)) // (2 * count(grade)))::BIGINT
           * 0.000001)::DECIMAL(16, 6) AS mean_grade,
       max(observed_at) AS last_observed_at
FROM (SELECT DISTINCT * FROM observation WHERE incident_no IS NOT NULL)
GROUP BY ALL
