-- uses: operation_rows
SELECT table_name, row_id, incident_name,
       if(known_at IS NULL, 'waiting', 'released') AS outcome, known_at AS released_at
FROM (
    SELECT table_name, row_id, incident_name, entered_at FROM operation_rows
    UNION SELECT 'final_report', row_id, incident_name, entered_at FROM final_report
)
LEFT JOIN (SELECT incident_name, min(entered_at) AS known_at FROM incident GROUP BY ALL) USING (incident_name)
WHERE incident_name IS NOT NULL AND (known_at IS NULL OR known_at > entered_at)
