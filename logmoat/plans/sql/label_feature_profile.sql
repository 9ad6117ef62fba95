SELECT label, count(*) AS requests,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    avg(url_length) AS mean_url_length,
    avg(url_entropy) AS mean_entropy,
    avg(win_ratio_404) AS mean_win_ratio_404,
    min(url_entropy) AS entropy_min,
    quantile_cont(url_entropy, 0.25) AS entropy_q1,
    quantile_cont(url_entropy, 0.5) AS entropy_median,
    quantile_cont(url_entropy, 0.75) AS entropy_q3,
    max(url_entropy) AS entropy_max
FROM request_labels
JOIN url_shape_features USING (request_id)
JOIN client_window_features USING (request_id)
GROUP BY label
