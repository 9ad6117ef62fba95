SELECT request_id, ip, ts,
    count(*) OVER (PARTITION BY ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS posts_in_window,
    in_burst AS caught_by_minute
FROM labelled_requests
WHERE is_auth_post AND ts IS NOT NULL
QUALIFY posts_in_window >= 5
