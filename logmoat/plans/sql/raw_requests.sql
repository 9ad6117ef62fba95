-- The archive as one log.
SELECT *, '' AS log_file FROM web_requests
