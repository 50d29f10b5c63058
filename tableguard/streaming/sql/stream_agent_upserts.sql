-- uses: typed_requests, first_agents
WITH requests AS (
    SELECT row_id, verb, named, agent_letter, agent_no,
           cell['salary']::INT AS salary, cell['competence'] AS competence, cell['specialty'] AS specialty
    FROM typed_requests
    WHERE target_table = 'field_agent' AND conforms AND agent_letter IS NOT NULL AND agent_no IS NOT NULL
),
agents AS (
    SELECT * FROM (
        SELECT NULL AS since, agent_letter, agent_no, salary, competence, specialty FROM first_agents
        UNION ALL
        SELECT row_id, agent_letter, agent_no, coalesce(salary, 13000), competence, specialty FROM requests
        WHERE verb = 'insert' AND competence IS NOT NULL AND specialty IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY agent_letter, agent_no ORDER BY since NULLS FIRST) = 1
),
updates AS (
    SELECT * FROM requests
    WHERE verb = 'update'
      AND NOT (list_contains(named, 'competence') AND competence IS NULL)
      AND NOT (list_contains(named, 'specialty') AND specialty IS NULL)
)
SELECT a.agent_letter, a.agent_no,
       coalesce(arg_max([u.salary], row_id) FILTER (list_contains(named, 'salary')), [a.salary])[1] AS salary,
       coalesce(arg_max(u.competence, row_id), a.competence) AS competence,
       coalesce(arg_max(u.specialty, row_id), a.specialty) AS specialty,
       count(row_id) AS n_updates
FROM agents AS a
LEFT JOIN updates AS u
    ON u.agent_letter = a.agent_letter AND u.agent_no = a.agent_no AND (since IS NULL OR since < row_id)
GROUP BY a.agent_letter, a.agent_no, a.salary, a.competence, a.specialty
