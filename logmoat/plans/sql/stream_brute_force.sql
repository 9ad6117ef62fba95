SELECT ip, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
    count(*) AS auth_posts, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_requests
WHERE is_auth_post AND ts IS NOT NULL
GROUP BY ALL
HAVING auth_posts >= 5
