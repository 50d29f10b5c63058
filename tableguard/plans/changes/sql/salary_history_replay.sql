-- uses: first_agents, typed_requests
WITH RECURSIVE requests AS (SELECT * FROM typed_requests WHERE target_table = 'field_agent' AND conforms),
events AS (
    SELECT a.agent_letter, a.agent_no, verb,
           cell['salary']::INT AS given, cell['percent']::INT AS pct, cell['below']::INT AS below,
           row_number() OVER (PARTITION BY a.agent_letter, a.agent_no ORDER BY r.row_id) AS turn
    FROM first_agents AS a JOIN requests AS r
      ON verb = 'raise' OR (verb = 'update' AND list_contains(named, 'salary')
                            AND r.agent_letter = a.agent_letter AND r.agent_no = a.agent_no)
),
history AS (
    SELECT agent_letter, agent_no, 0::BIGINT AS turn, false AS hit, salary FROM first_agents
    UNION ALL
    SELECT h.agent_letter, h.agent_no, e.turn,
           (salary < below AND try_cast(round(salary * 0.01 * (100 + pct)) AS INT) IS NOT NULL) IS TRUE AS is_hit,
           CASE WHEN verb = 'update' THEN given WHEN is_hit THEN round(salary * 0.01 * (100 + pct))::INT ELSE salary END
    FROM history AS h
    JOIN events AS e ON e.agent_letter = h.agent_letter AND e.agent_no = h.agent_no AND e.turn = h.turn + 1
)
SELECT agent_letter, agent_no, first(salary ORDER BY turn) AS start_salary, last(salary ORDER BY turn) AS final_salary,
       count(*) FILTER (hit) AS n_raises
FROM history GROUP BY ALL
