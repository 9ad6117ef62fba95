WITH judged AS (
    SELECT ground_truth, label FROM ground_truth_labels JOIN request_labels USING (request_id)
)
SELECT t.ground_truth, l.label,
    (SELECT count(*) FROM judged j
     WHERE t.ground_truth IN (j.ground_truth, 'All') AND l.label IN (j.label, 'All')) AS requests
FROM (SELECT ground_truth FROM judged UNION SELECT 'All') t,
    (SELECT label FROM judged UNION SELECT 'All') l
