SELECT ip, count(*) AS requests, count(DISTINCT path) AS unique_paths,
    min(ts) AS first_seen, max(ts) AS last_seen,
    count(*) FILTER (label <> 'benign') AS attacks,
    (20000 * attacks + requests) // (2 * requests) / 1e4 AS attack_ratio,
    list(DISTINCT label ORDER BY label) AS distinct_labels,
    geo_country, geo_iso
FROM labelled_requests JOIN client_places USING (ip)
WHERE request_id IN (SELECT request_id FROM noise_filter)
GROUP BY ip, geo_country, geo_iso
