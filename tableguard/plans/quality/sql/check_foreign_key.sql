-- uses: row_keys, row_references
SELECT table_name, row_id, parent_table FROM row_references AS child
WHERE NOT EXISTS (SELECT 1 FROM row_keys WHERE table_name = child.parent_table AND key = child.key)
