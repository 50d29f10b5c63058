-- uses: load_verdicts, row_references
-- The references that find no accepted parent in a load with checks as warnings.
SELECT * FROM row_references
ANTI JOIN (SELECT table_name AS parent_table, key FROM load_verdicts WHERE NOT is_strict AND verdict = 'accepted')
    USING (parent_table, key)
