SELECT report_date, title,
       count(DISTINCT row_id) FILTER (entry_kind = 'line') AS line_count,
       count(DISTINCT row_id) FILTER (entry_kind = 'follow_up') AS follow_up_count,
       stated_lines
FROM (
    SELECT report_date, title, first(n_lines ORDER BY row_id) AS stated_lines FROM final_report
    WHERE report_date IS NOT NULL AND title IS NOT NULL GROUP BY ALL
)
LEFT JOIN report_entry USING (report_date, title)
GROUP BY ALL
