-- The parsed lines of all files as one log.
SELECT line_id AS request_id, * REPLACE ('' AS log_file) FROM access_log_parse
