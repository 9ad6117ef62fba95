-- Each file's CSV records if it has any, else its parsed lines.
SELECT line_id AS request_id, * FROM upload_csv_parse
UNION ALL
SELECT line_id, * EXCLUDE (line_format) FROM upload_line_parse
WHERE log_file NOT IN (SELECT log_file FROM upload_csv_parse)
