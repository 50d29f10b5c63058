-- uses: first_agents
SELECT competence, count(*) AS n_agents,
       sum(salary)::BIGINT AS payroll_before, sum(raised)::BIGINT AS payroll_after,
       count(*) FILTER (salary > 25000) AS n_over_before, count(*) FILTER (raised > 25000) AS n_over_after
FROM (SELECT *, if(salary < 60000, round(salary * 1.10), salary) AS raised FROM first_agents)
WHERE competence IS NOT NULL
GROUP BY ALL
