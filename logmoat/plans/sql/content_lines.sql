-- Lines that are neither blank nor comments, with their trimmed text.
SELECT *, trim(line, e' \t\n\x0b\f\r') AS text FROM log_lines WHERE text <> '' AND text NOT LIKE '#%'
