-- reading endpoint_hits as alert_hits
SELECT * RENAME (opener AS event_id) FROM folded_alerts
