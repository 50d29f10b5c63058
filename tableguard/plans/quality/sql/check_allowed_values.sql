SELECT DISTINCT row_id, report_date, title, report_type FROM final_report
WHERE report_type NOT IN ('Ledningsrapport', 'Fältrapport')
