-- Runs of alert_hits with equal keys and pauses of at most ten minutes.
SELECT first(hit ORDER BY ts, hit) AS opener, host, rule_id, target,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hit_count,
    first(score ORDER BY ts, hit) AS score, first(severity ORDER BY ts, hit) AS severity
FROM (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 600000000)
        OVER (PARTITION BY host, rule_id, target ORDER BY ts, hit) AS alert_no
    FROM (
        SELECT *, epoch_us(ts)
            - lag(epoch_us(ts)) OVER (PARTITION BY host, rule_id, target ORDER BY ts, hit) AS pause
        FROM alert_hits
    )
)
GROUP BY host, rule_id, target, alert_no
