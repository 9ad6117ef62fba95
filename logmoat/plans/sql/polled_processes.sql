-- The last entry per pid of every process poll.
SELECT poll_id, previous_id, host, ts, entry.*
FROM (
    SELECT *, unnest(processes) AS entry, generate_subscripts(processes, 1) AS item_no
    FROM sequenced_polls WHERE collector = 'process'
)
WHERE entry.pid IS NOT NULL
QUALIFY item_no = max(item_no) OVER (PARTITION BY poll_id, entry.pid)
