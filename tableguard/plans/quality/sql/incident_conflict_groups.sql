WITH RECURSIVE submitted AS (SELECT DISTINCT row_id, incident_name, incident_no FROM incident),
links AS (
    SELECT a.row_id AS one, b.row_id AS other FROM submitted AS a JOIN submitted AS b USING (incident_name)
    UNION SELECT a.row_id, b.row_id FROM submitted AS a JOIN submitted AS b USING (incident_no)
),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS row_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY one HAVING group_size > 1
