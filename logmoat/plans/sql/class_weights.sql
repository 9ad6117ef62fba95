SELECT request_id, (label <> 'benign')::int AS y,
    count(*) OVER (PARTITION BY y) AS class_rows,
    100 * class_rows / count(*) OVER () AS class_share_pct,
    count(*) OVER () / (class_rows * count(DISTINCT y) OVER ()) AS weight
FROM request_labels
