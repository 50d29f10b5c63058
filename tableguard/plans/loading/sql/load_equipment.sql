-- uses: load_verdicts
SELECT table_name, row_id, verdict FROM load_verdicts
WHERE NOT is_strict AND table_name IN ('equipment_type', 'equipment', 'agent_equipment')
