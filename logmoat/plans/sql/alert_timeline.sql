SELECT bin_no, severity, make_timestamptz(lo + (bin_no - 1) * span // 20) AS bin_start,
    count(*) AS alerts, (sum(count(*)) OVER (PARTITION BY severity))::bigint AS severity_total
FROM (
    SELECT severity, min(epoch_us(ts)) OVER () AS lo, max(epoch_us(ts)) OVER () - lo AS span,
        least(20 * (epoch_us(ts) - lo) // greatest(span, 1) + 1, 20)::int AS bin_no
    FROM stored_alerts
)
GROUP BY bin_no, severity, lo, span
