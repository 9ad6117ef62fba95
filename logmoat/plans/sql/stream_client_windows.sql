SELECT ip, to_timestamp(floor(epoch(ts) / 300) * 300) AS bucket_start,
    count(*) AS requests, count(DISTINCT path) AS unique_paths,
    avg((status = 404)::int) AS ratio_404, avg((status BETWEEN 400 AND 499)::int) AS ratio_4xx
FROM normalized_requests
WHERE ts IS NOT NULL
GROUP BY ALL
