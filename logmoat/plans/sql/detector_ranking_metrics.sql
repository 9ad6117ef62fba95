WITH scores AS (
    UNPIVOT (SELECT y, url_length, special_chars, special_ratio, digit_ratio FROM feature_matrix_export)
    ON url_length, special_chars, special_ratio, digit_ratio INTO NAME detector VALUE score
), ranked AS (
    SELECT *, quantile_cont(score, 0.75) OVER (PARTITION BY detector) AS cutoff,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(y) OVER (PARTITION BY detector ORDER BY score DESC) AS precision_from_here
    FROM scores WINDOW rising AS (PARTITION BY detector ORDER BY score)
), counts AS (
    SELECT detector, cutoff, count(*) AS total,
        count(*) FILTER (y = 1) AS attacks,
        count(*) FILTER (score > cutoff) AS flagged,
        count(*) FILTER (y = 1 AND score > cutoff) AS caught,
        count(*) FILTER ((y = 1) = (score > cutoff)) AS correct,
        sum(mid_rank * y) AS rank_sum, sum(precision_from_here * y) AS precision_sum
    FROM ranked GROUP BY ALL
)
SELECT detector, cutoff, correct / total AS accuracy,
    caught / greatest(flagged, 1) AS precision_score,
    caught / greatest(attacks, 1) AS recall_score,
    2 * caught / greatest(flagged + attacks, 1) AS f1_score,
    if(attacks IN (0, total), 0.5,
        (rank_sum - attacks * (attacks + 1) / 2) / (attacks * (total - attacks))) AS roc_auc,
    if(attacks IN (0, total), 0, precision_sum / attacks) AS pr_auc
FROM counts
