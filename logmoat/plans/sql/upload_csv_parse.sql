WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY log_file) AS is_first,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS is_closed,
        [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS cells
    FROM log_lines
), headers AS (
    SELECT log_file, [lower(trim(cell, e' \t\n\x0b\f\r')) FOR cell IN cells] AS header
    FROM split WHERE is_first AND contains(line, ',')
), picked AS (
    SELECT line_id, log_file, [
        nullif(cells[list_position(header, [a FOR a IN aliases IF a IN header][1])], '')
        FOR aliases IN [
            ['url', 'path', 'uri'], ['ip', 'client_ip', 'remote_addr'], ['method', 'verb'],
            ['status', 'status_code'], ['ua', 'user_agent'], ['ts', 'timestamp', 'time']]
    ] AS field
    FROM split JOIN headers USING (log_file)
    WHERE list_has_any(header, ['url', 'path', 'uri']) AND NOT is_first AND is_closed
        AND len(cells) <= len(header) AND trim(line, e' \t\n\x0b\f\r') <> ''
)
SELECT line_id, log_file, coalesce(field[2], '127.0.0.1') AS ip, '-' AS remote_user,
    coalesce(try_strptime(field[6], '%d/%b/%Y:%H:%M:%S %z'),
        try_cast(regexp_extract(field[6], '^\d{4}-.*T.*(Z|[+-]\d\d:?\d\d)$') AS timestamptz)) AS ts,
    upper(coalesce(field[3], 'GET')) AS method, coalesce(field[1], '/') AS url, 'HTTP/1.1' AS proto,
    try_cast(regexp_extract(coalesce(field[4], '200'), '^[+-]?\d+$') AS int) AS status,
    0::bigint AS bytes, '-' AS referrer, coalesce(field[5], 'Mozilla/5.0') AS ua
FROM picked
WHERE status IS NOT NULL
