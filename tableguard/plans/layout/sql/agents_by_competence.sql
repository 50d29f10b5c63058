SELECT row_number() OVER (
           ORDER BY translate(lower(competence), 'äå', 'åä') NULLS FIRST,
                    agent_letter NULLS FIRST, agent_no NULLS FIRST, row_id
       ) AS sort_no,
       agent_letter, agent_no, specialty, competence
FROM field_agent
