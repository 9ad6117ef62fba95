-- Each distinct URL with its path and query.
SELECT url, decoded_url, encoding_depth, path_raw, query,
    CASE WHEN tidy IN ('/index', '/index.html', '/index.htm', '/index.php', '/default.aspx')
        THEN '/' ELSE coalesce(nullif(rtrim(tidy, '/'), ''), '/') END AS path
FROM (
    SELECT *,
        regexp_replace(regexp_replace(decoded_url, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', '') AS bare,
        regexp_replace(split_part(bare, '#', 1), '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS schemeless,
        regexp_replace(schemeless, '^//[^/?]*', '') AS hostless,
        split_part(hostless, '?', 1) AS path_raw,
        hostless[length(path_raw) + 2:] AS query,
        regexp_replace(trim(lower(path_raw), e' \t\n\x0b\f\r'), '/+', '/', 'g') AS collapsed,
        regexp_replace(collapsed, '[\x00-\x1f\x7f]', '', 'g') AS tidy
    FROM decoded_urls
)
