-- uses: model_tables, load_verdicts, clamp_end_date
WITH repaired AS (
    SELECT 'team_leader' AS table_name, row_id, true AS was_repaired FROM team_leader WHERE salary IS NULL
    UNION
    SELECT 'field_agent', row_id, true FROM field_agent WHERE salary IS NULL
    UNION
    SELECT table_name, row_id, true FROM operation_rows JOIN clamp_end_date USING (table_name, row_id)
    WHERE end_by_week != end_date
),
counts AS (
    SELECT table_name, count(row_id) AS n_offered,
           count(*) FILTER (verdict = 'accepted') AS n_accepted,
           count(*) FILTER (verdict = 'limit') AS n_limit,
           count(*) FILTER (verdict = 'missing') AS n_missing,
           count(*) FILTER (verdict = 'orphan') AS n_orphan,
           count(*) FILTER (verdict = 'duplicate') AS n_duplicate,
           count(*) FILTER (verdict = 'accepted' AND was_repaired) AS n_repaired,
           count(*) FILTER (verdict = 'accepted' AND fails_after_repair) AS n_warned
    FROM model_tables
    LEFT JOIN (FROM load_verdicts WHERE NOT is_strict) USING (table_name)
    LEFT JOIN row_faults USING (table_name, row_id)
    LEFT JOIN repaired USING (table_name, row_id)
    GROUP BY ALL
)
FROM counts
UNION ALL
SELECT 'incident_log', n_accepted, n_accepted, 0, 0, 0, 0, 0, 0 FROM counts WHERE table_name = 'incident'
