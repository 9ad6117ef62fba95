WITH entries AS (
    SELECT poll_id, previous_id, item_no::int AS item_no, host, ts,
        concat(entry.hive, '\', entry.subkey, '\', entry.name) AS target,
        coalesce(entry.command, '') AS command
    FROM (
        SELECT *, unnest(autoruns) AS entry, generate_subscripts(autoruns, 1) AS item_no
        FROM sequenced_polls WHERE collector = 'autorun'
    )
)
SELECT * EXCLUDE (previous_id),
    regexp_matches(command, '(?i)\\appdata\\|\\temp\\|powershell|wscript') AS is_suspicious,
    previous_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM entries earlier
        WHERE earlier.poll_id = e.previous_id AND earlier.target = e.target
            AND earlier.command = e.command
    ) AS is_new
FROM entries e
