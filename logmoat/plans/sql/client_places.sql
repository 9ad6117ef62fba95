-- Country and code of each distinct client text.
SELECT ip, place[1] AS geo_country, place[2] AS geo_iso
FROM (
    SELECT ip, CASE
        WHEN is_internal THEN ['Internal / Private', 'INT']
        WHEN range_id IS NOT NULL
            THEN [coalesce(nullif(country, ''), 'Unknown'), coalesce(nullif(iso_code, ''), 'UNK')]
        WHEN ip LIKE '198.51.100.%' THEN ['Attacker Lab / External', 'ATT']
        WHEN ip LIKE '203.0.113.%' THEN ['United States', 'USA']
        WHEN ip LIKE '192.0.2.%' THEN ['BruteForce Source / External', 'BFR']
        WHEN ip LIKE '%:%' THEN ['IPv6 Global', 'IP6']
        ELSE ['Unknown Origin', 'UNK']
    END AS place
    FROM client_addresses LEFT JOIN geo_ranges ON number BETWEEN ip_from AND ip_to
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_to - ip_from, range_id) = 1
)
