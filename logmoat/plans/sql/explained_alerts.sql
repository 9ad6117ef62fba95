-- Stored alerts with their reasons and evidence read from JSON.
SELECT *,
    if(json_type(listed) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(listed, '$[*]')),
        listed ->> '$[*]', []) AS reasons,
    if(json_type(evidence, 'actor') = 'VARCHAR', evidence ->> 'actor', NULL) AS evidence_actor
FROM (
    SELECT *, try_cast(reasons_json AS json) AS listed, try_cast(evidence_json AS json) AS evidence
    FROM stored_alerts
)
