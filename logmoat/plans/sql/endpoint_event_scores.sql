SELECT event_id, host, ts, action, rule_ids, novel, score, severity
FROM (
    SELECT *, (6 * local_severity + if(novel, 50, 0)) / 10 AS score
    FROM (
        SELECT *, event_id IN (SELECT event_id FROM stream_host_novelty) AS novel
        FROM endpoint_rule_hits WHERE action <> 'heartbeat'
    )
) ASOF JOIN severity_levels ON score >= lowest
