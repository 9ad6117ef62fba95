-- Each poll with the id of the same host's and collector's previous one.
SELECT *, polled_at AS ts,
    lag(poll_id) OVER (PARTITION BY host, collector ORDER BY polled_at, poll_id) AS previous_id
FROM host_polls
