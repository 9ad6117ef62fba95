WITH timed AS (
    SELECT request_id, floor(epoch(ts) / 60)::bigint AS minute_no
    FROM clean_requests WHERE ts IS NOT NULL
)
SELECT to_timestamp(minute_no * 60) AS minute_start, count(request_id) AS total_requests
FROM (SELECT unnest(generate_series(min(minute_no), max(minute_no))) AS minute_no FROM timed)
LEFT JOIN timed USING (minute_no)
GROUP BY minute_no
