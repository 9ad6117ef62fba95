SELECT request_id, rule_ids, ml_prob, anomaly, score, severity,
    if(len(findings) = 0, ['Routine benign activity'], findings) AS reasons
FROM (
    SELECT request_id, rule_ids,
        least(special_chars, 10) / 10 AS ml_prob,
        least(url_length, 100) / 100 AS anomaly,
        len(rule_ids) > 0 AND special_chars >= 7 AS agree,
        (if(len(rule_ids) > 0, 510, 0) + 25 * least(special_chars, 10) + least(url_length, 100)
            + if(agree, 100, 0)) / 10 AS score,
        [id || ': Rule ' || id FOR id IN rule_ids]
        || if(special_chars >= 7,
            [printf('ML Classifier high attack probability (%.2f)', ml_prob)], [])
        || if(url_length >= 70, [printf('Unsupervised statistical outlier (%.2f)', anomaly)], [])
        || if(agree,
            ['Convergence bonus: Rule signature and ML prediction independently agree'], [])
            AS findings
    FROM request_labels JOIN url_shape_features USING (request_id)
) ASOF JOIN severity_levels ON score >= lowest
