SELECT line_id, log_file, line_no, 'Line ' || line_no || ': ' || line AS entry
FROM content_lines ANTI JOIN access_log_parse USING (line_id)
