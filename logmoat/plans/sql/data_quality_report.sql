SELECT count(*) AS total_records,
    count(DISTINCT ip) AS unique_ips,
    count(DISTINCT path) AS unique_paths,
    count(*) FILTER (referrer IS NULL) AS missing_referrers,
    count(*) FILTER (ua = 'EMPTY_UA') AS empty_user_agents,
    min(ts) AS start_time,
    max(ts) AS end_time,
    list_sort(array(SELECT {method: method, requests: count(*)} FROM clean_requests GROUP BY method))
        AS method_counts,
    list_sort(array(SELECT {status: status, requests: count(*)} FROM clean_requests GROUP BY status))
        AS status_counts
FROM clean_requests
