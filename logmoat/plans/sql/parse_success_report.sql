SELECT l.log_file, count(p.line_id) + count(r.line_id) AS attempted,
    count(p.line_id) AS parsed, count(r.line_id) AS rejected,
    (20000 * parsed + attempted) // greatest(2 * attempted, 1) / 100 AS success_pct
FROM log_lines l
LEFT JOIN access_log_parse p ON p.line_id = l.line_id
LEFT JOIN access_log_rejects r ON r.line_id = l.line_id
GROUP BY l.log_file
