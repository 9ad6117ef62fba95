-- reading web_hits as alert_hits
SELECT * RENAME (opener AS request_id, target AS ip) FROM folded_alerts
