-- uses: load_verdicts
SELECT row_id, incident_name, incident_no,
       CASE WHEN judged.verdict != 'duplicate' THEN judged.verdict
            WHEN bool_or(judged.verdict = 'accepted') OVER (PARTITION BY incident_name ORDER BY row_id)
                THEN 'duplicate_name'
            ELSE 'duplicate_no' END AS verdict,
       if(judged.verdict = 'accepted', date_trunc('second', entered_at), NULL) AS logged_at
FROM (SELECT DISTINCT * FROM incident) JOIN load_verdicts AS judged USING (row_id)
WHERE table_name = 'incident' AND NOT is_strict
