SELECT * EXCLUDE (row_id, entered_at) FROM operation_completed
