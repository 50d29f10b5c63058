SELECT row_id, agent_letter, agent_no, salary AS old_salary,
       if(salary < 60000, round(salary * 1.10), salary)::BIGINT AS new_salary,
       (salary < 60000) IS TRUE AS raised
FROM field_agent
