SELECT event_id, s.host, rule_ids[1] AS rule_id,
    coalesce(lower(name) IN ('code.exe', 'python.exe', 'py.exe', 'docker.exe', 'dockerd.exe',
        'git.exe', 'devenv.exe', 'pytest.exe'), false) AS allowlisted,
    s.score AS score_before,
    if(allowlisted, 0, s.score) AS score,
    if(allowlisted, 'INFO', s.severity) AS severity
FROM endpoint_event_scores s JOIN distinct_events USING (event_id)
WHERE len(rule_ids) > 0
