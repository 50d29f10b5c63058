SELECT * FROM (
    SELECT 'team_leader' AS table_name, row_id, first_name, last_name FROM team_leader
    UNION ALL SELECT 'field_agent', row_id, first_name, last_name FROM field_agent
)
SEMI JOIN (VALUES ('Orvo Tal', 'Brunnivex'), ('Ysmer', 'Kvoldrath'), ('Hedrix', 'Vaskelöv'))
    AS banned(first_name, last_name) USING (first_name, last_name)
