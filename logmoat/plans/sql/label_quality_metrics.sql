-- Shares are rounded half up in whole ten-thousandths.
SELECT tp, fp, fn, tn, p / 1e4 AS precision_score, r / 1e4 AS recall_score,
    if(p + r = 0, 0, (4 * p * r + p + r) // (2 * (p + r))) / 1e4 AS f1_score
FROM (
    SELECT
        count(*) FILTER (label <> 'benign' AND ground_truth <> 'benign') AS tp,
        count(*) FILTER (label <> 'benign' AND ground_truth = 'benign') AS fp,
        count(*) FILTER (label = 'benign' AND ground_truth <> 'benign') AS fn,
        count(*) FILTER (label = 'benign' AND ground_truth = 'benign') AS tn,
        if(tp + fp = 0, 10000, (20000 * tp + tp + fp) // (2 * (tp + fp))) AS p,
        if(tp + fn = 0, 10000, (20000 * tp + tp + fn) // (2 * (tp + fn))) AS r
    FROM ground_truth_labels JOIN request_labels USING (request_id)
)
