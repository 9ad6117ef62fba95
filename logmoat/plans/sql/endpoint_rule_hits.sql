SELECT event_id, host, ts, action, [hit.id FOR hit IN tests IF hit.fires] AS rule_ids,
    coalesce(list_max([hit.severity FOR hit IN tests IF hit.fires]), 0) AS local_severity
FROM (
    SELECT *, [
        {id: 'EP-PROC-001', severity: 85, fires:
            lower(parent_name) IN ('winword.exe', 'excel.exe', 'powerpnt.exe', 'outlook.exe')
            AND lower(name) IN
                ('powershell.exe', 'cmd.exe', 'wscript.exe', 'cscript.exe', 'mshta.exe')},
        {id: 'EP-PROC-002', severity: 80, fires: lower(name) IN ('powershell.exe', 'pwsh.exe')
            AND regexp_matches(cmdline, '(?i)\s-(e|enc|encodedcommand)\s')},
        {id: 'EP-PROC-003', severity: 75, fires:
            regexp_matches(exe, '(?i)\\(appdata\\local\\temp|users\\public|windows\\temp)\\')},
        {id: 'EP-NET-001', severity: 55, fires:
            remote_port IN (4444, 1337, 6667, 31337, 8888, 9001)},
        {id: 'EP-AUTH-001', severity: 70, fires: ts IS NOT NULL
            AND count(*) FILTER (action = 'logon_failed')
                OVER (PARTITION BY host ORDER BY epoch_us(ts) RANGE 60000000 PRECEDING) >= 5},
        {id: 'EP-FILE-001', severity: 90, fires: action = 'file_churn'},
        {id: 'EP-PERSIST-001', severity: 80, fires: action = 'persistence_add'
            AND regexp_matches(concat_ws(' ', target, cmdline), '(?i)\\(temp|appdata)\\')}
    ] AS tests
    FROM distinct_events
)
