SELECT (row_number() OVER (ORDER BY count(*) DESC, ip))::int AS place, ip,
    count(*) AS attacks, min(ts) AS first_attack, max(ts) AS last_attack
FROM request_labels
WHERE label <> 'benign'
GROUP BY ip
QUALIFY place <= 10
