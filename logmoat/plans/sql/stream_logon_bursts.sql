SELECT event_id, host, ts, actor,
    count(*) OVER recent AS failures, min(ts) OVER recent AS window_first_ts
FROM distinct_events
WHERE action = 'logon_failed' AND ts IS NOT NULL
WINDOW recent AS (PARTITION BY host ORDER BY epoch_us(ts) RANGE 60000000 PRECEDING)
QUALIFY failures >= 5
