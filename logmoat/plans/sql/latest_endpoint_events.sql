SELECT (row_number() OVER (ORDER BY event_id DESC))::int AS place, *
FROM endpoint_event_scores
QUALIFY place <= 200
