-- Each distinct client text, with its IPv4 number and whether it is internal.
SELECT ip, number,
    (number IS NOT NULL AND (octets[1] IN (10, 127) OR octets[:2] = [192, 168]
        OR (octets[1] = 172 AND octets[2] BETWEEN 16 AND 31)))
    OR regexp_full_match(ip, '(0{1,4}:){7}0{0,3}1')
    OR (regexp_full_match(ip, '(0{1,4}(:0{1,4})*)?::(0{1,4}:)*0{0,3}1')
        AND len(regexp_extract_all(ip, '\d+')) < 8) AS is_internal
FROM (
    SELECT ip, try_cast(string_split(ip, '.') AS utinyint[])::bigint[] AS octets,
        if(len(octets) = 4 AND array_to_string(octets, '.') = ip,
            ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4], NULL) AS number
    FROM (SELECT DISTINCT ip FROM web_requests)
)
