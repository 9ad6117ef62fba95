SELECT coalesce(p.geo_country, 'All') AS geo_country, coalesce(r.label, 'All') AS label,
    count(*) AS requests,
    count(*) FILTER (r.label <> 'benign') AS attacks,
    count(*) FILTER (status >= 400) AS errors,
    count(DISTINCT ip) AS unique_ips,
    (2000 * attacks + requests) // (2 * requests) / 10 AS attack_pct
FROM labelled_requests r JOIN client_places p USING (ip)
GROUP BY CUBE (p.geo_country, r.label)
HAVING requests > 0
