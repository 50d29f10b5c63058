-- uses: load_verdicts
SELECT table_name, row_id, verdict AS reason FROM load_verdicts WHERE is_strict AND verdict != 'accepted'
