-- uses: row_faults, row_references
-- The verdict of every row in a load, both with checks as warnings and with checks enforced.
WITH RECURSIVE screened AS (
    SELECT table_name, row_id, key, is_strict,
           CASE WHEN over_limit THEN 'limit' WHEN lacks_value THEN 'missing'
                WHEN is_strict AND fails_after_repair THEN 'check' END AS fault
    FROM (SELECT *, unnest([false, true]) AS is_strict FROM row_faults)
),
contested_incidents AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS turn
    FROM (
        SELECT * FROM (SELECT DISTINCT row_id, incident_name, incident_no FROM incident)
        WHERE row_id IN (SELECT row_id FROM screened WHERE table_name = 'incident' AND fault IS NULL)
        QUALIFY count(*) OVER (PARTITION BY incident_name) > 1 OR count(*) OVER (PARTITION BY incident_no) > 1
    )
),
one_at_a_time AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS row_id, false AS lost, []::VARCHAR[] AS names, []::BIGINT[] AS numbers
    UNION ALL
    SELECT next.turn, next.row_id,
           list_contains(names, incident_name) OR list_contains(numbers, incident_no) AS is_taken,
           if(is_taken, names, list_append(names, incident_name)),
           if(is_taken, numbers, list_append(numbers, incident_no))
    FROM one_at_a_time AS so_far JOIN contested_incidents AS next ON next.turn = so_far.turn + 1
),
roots AS (
    SELECT table_name, row_id, key, is_strict,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN table_name = 'incident'
                    THEN if(row_id IN (SELECT row_id FROM one_at_a_time WHERE lost), 'duplicate', 'accepted')
                WHEN row_id > min(row_id) OVER (PARTITION BY table_name, key, is_strict, fault) THEN 'duplicate'
                ELSE 'accepted' END AS verdict
    FROM screened WHERE table_name IN ('team_leader', 'field_agent', 'equipment_type', 'incident')
),
wanted AS (SELECT *, unnest([false, true]) AS is_strict FROM row_references),
items AS (
    SELECT table_name, row_id, key, is_strict,
           coalesce(fault, lack, if(
               row_id > min(row_id) OVER (PARTITION BY key, is_strict, fault, lack), 'duplicate', 'accepted'
           )) AS verdict
    FROM screened LEFT JOIN (
        SELECT DISTINCT table_name, row_id, is_strict, 'orphan' AS lack FROM wanted
        ANTI JOIN (SELECT table_name AS parent_table, key, is_strict FROM roots WHERE verdict = 'accepted')
            USING (parent_table, key, is_strict)
    ) USING (table_name, row_id, is_strict)
    WHERE table_name = 'equipment'
),
parents AS (FROM roots UNION ALL FROM items),
leaves AS (
    SELECT table_name, row_id, key, is_strict,
           coalesce(fault, lack, if(
               row_id > min(row_id) OVER (PARTITION BY table_name, key, is_strict, fault, lack), 'duplicate', 'accepted'
           )) AS verdict
    FROM screened LEFT JOIN (
        SELECT DISTINCT table_name, row_id, is_strict, 'orphan' AS lack FROM wanted
        ANTI JOIN (SELECT table_name AS parent_table, key, is_strict FROM parents WHERE verdict = 'accepted')
            USING (parent_table, key, is_strict)
    ) USING (table_name, row_id, is_strict)
    WHERE table_name IN ('agent_equipment', 'operation_ongoing', 'operation_completed', 'final_report')
)
FROM parents UNION ALL FROM leaves
