WITH gaps AS (
    SELECT *, epoch_us(ts) AS micros,
        coalesce(micros - lag(micros) OVER (PARTITION BY ip ORDER BY ts, request_id), 0) / 1e6 AS gap
    FROM clean_requests WHERE ts IS NOT NULL
)
SELECT request_id, ip, ts,
    gap AS inter_request_gap,
    count(*) OVER recent AS win_req_count,
    avg((status = 404)::int) OVER recent AS win_ratio_404,
    avg((status BETWEEN 400 AND 499)::int) OVER recent AS win_ratio_4xx,
    avg(gap) OVER recent AS win_gap_mean,
    coalesce(stddev_samp(gap) OVER recent, 0) AS win_gap_std,
    count(DISTINCT path) OVER (PARTITION BY ip, floor(epoch(ts) / 300)) AS win_unique_paths,
    win_unique_paths / win_req_count AS win_path_scan_ratio
FROM gaps
WINDOW recent AS (PARTITION BY ip ORDER BY micros RANGE 299999999 PRECEDING)
UNION ALL BY NAME
SELECT request_id, ip, ts FROM clean_requests WHERE ts IS NULL
