SELECT log_file, size_bytes,
    printf('%.2f %s', floor(size_bytes / 1024 ** unit * 100 + 0.5) / 100,
        ['B', 'KB', 'MB', 'GB', 'TB'][unit + 1]) AS size_text,
    physical_lines, len(lines) AS content_lines,
    lines[:5] AS first_lines, lines[greatest(len(lines) - 4, 1):] AS last_lines,
    CASE
        WHEN list_avg([regexp_matches(t,
            '^\S+ \S+ \S+ \[.*?\] "[A-Z]+ \S+.*?" \d{3} \S+ ".*?" ".*?"')::int FOR t IN probe]) >= 0.5
            THEN 'combined'
        WHEN list_avg([regexp_matches(t,
            '^\S+ \S+ \S+ \[.*?\] "[A-Z]+ \S+.*?" \d{3} \S+')::int FOR t IN probe]) >= 0.5
            THEN 'common'
        ELSE 'unknown'
    END AS log_format
FROM (
    SELECT l.log_file, sum(strlen(l.line) + 1)::bigint AS size_bytes,
        least(floor(log2(size_bytes) / 10), 4)::int AS unit,
        count(*) AS physical_lines,
        coalesce(list(c.line ORDER BY c.line_no) FILTER (text IS NOT NULL), []) AS lines,
        (list(text ORDER BY c.line_no) FILTER (text IS NOT NULL))[:50] AS probe
    FROM log_lines l LEFT JOIN content_lines c USING (line_id)
    GROUP BY l.log_file
)
