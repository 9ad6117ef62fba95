SELECT line_id, log_file, line_format, * EXCLUDE (line_id, log_file, line_format, precedence)
FROM (
    SELECT *, 'json' AS line_format, 1 AS precedence FROM json_log_records
    UNION ALL SELECT *, 'standard', 2 FROM access_log_parse
    UNION ALL SELECT *, 'loose', 3 FROM loose_log_records
)
QUALIFY precedence = min(precedence) OVER (PARTITION BY line_id)
