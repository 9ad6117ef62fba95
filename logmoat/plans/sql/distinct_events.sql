-- Telemetry without resent copies, with its attributes if they are valid JSON.
SELECT *, try_cast(attrs_json AS json) AS attrs FROM (SELECT DISTINCT * FROM agent_events)
