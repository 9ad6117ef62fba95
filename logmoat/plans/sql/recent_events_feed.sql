SELECT s.host, (row_number() OVER (PARTITION BY s.host ORDER BY event_id DESC))::int AS place,
    event_id, s.ts, s.action, left(coalesce(target, ''), 60) AS short_target, score,
    CASE WHEN score >= 60 THEN 'High' WHEN score >= 40 THEN 'Med' ELSE 'Low' END AS band
FROM endpoint_event_scores s JOIN distinct_events USING (event_id)
QUALIFY place <= 50
