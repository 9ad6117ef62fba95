-- Every request with normalised fields and the parts of its URL.
SELECT * REPLACE (
    upper(trim(method, e' \t\n\x0b\f\r')) AS method,
    nullif(nullif(referrer, '-'), '') AS referrer,
    coalesce(nullif(nullif(trim(ua, e' \t\n\x0b\f\r'), '-'), ''), 'EMPTY_UA') AS ua,
    coalesce(remote_user, '-') AS remote_user,
    coalesce(proto, '-') AS proto
), url AS raw_url
FROM raw_requests JOIN url_parts USING (url)
