WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER in_order AS position, lag(ts, 39) OVER in_order AS first_ts,
        list(event_type) OVER (in_order ROWS 39 PRECEDING) AS kinds
    FROM file_events WHERE NOT is_directory
    WINDOW in_order AS (PARTITION BY host ORDER BY ts, change_id)
), dense AS (
    SELECT * FROM changes WHERE epoch_us(ts) - epoch_us(first_ts) <= 10000000
), fired(host, position) AS (
    SELECT host, min(position) FROM dense GROUP BY host
    UNION ALL
    SELECT host, min(d.position) FROM fired f JOIN dense d USING (host)
    WHERE d.position >= f.position + 40 GROUP BY host
)
SELECT change_id, host, ts, first_ts, src_path AS target, 40 AS event_count,
    [{event_type: kind.key, changes: kind.value::int}
        FOR kind IN list_sort(map_entries(list_histogram(kinds)))] AS breakdown
FROM dense JOIN fired USING (host, position)
