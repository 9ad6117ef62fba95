SELECT l.log_file,
    count(*) FILTER (r.line_id IS NOT NULL OR (c.line_id IS NOT NULL AND NOT is_header)) AS attempted,
    count(r.line_id) AS parsed, attempted - parsed AS rejected,
    (20000 * parsed + attempted) // greatest(2 * attempted, 1) / 100 AS success_pct
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY log_file)
        AND log_file IN (SELECT log_file FROM upload_csv_parse) AS is_header
    FROM log_lines
) l
LEFT JOIN content_lines c ON c.line_id = l.line_id
LEFT JOIN uploaded_requests r ON r.line_id = l.line_id
GROUP BY l.log_file
