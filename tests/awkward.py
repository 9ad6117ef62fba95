"""Small edge-case tables: boundary values, hot keys, ties, nulls, duplicates and malformed text.

All data is synthetic, including the credentials and the corrupted lines.
"""

import json
import random

from tests.builders import make_access_line, at, log_lines, make_posted_batch

URLS = [
    "/",
    "",
    "/Shop//Item/?id=1&b=2#top",
    "/INDEX.HTML",
    "/index.php/",
    "//host.example///v1//users/",
    "https://host.example?only=query",
    "javascript:alert(1)",
    "/find?q=union+station",
    "/find?q=%C3%A9union+select+1",
    "/find?q=reunion+select",
    "/find?q=union%0Dselect",
    "/find?q=union%0Aselect",
    "/item?id=1%2527%2520OR%25201%253D1",
    "/a%252525252e%252525252e/",
    "/files?name=..%2F..%2Fetc%2Fpasswd",
    "/p?x=%3Cscript%3Ealert('1');(2)=3%3C/script%3E--",
    "/run?c=%3B%20cat%20/etc/hosts;'a'='b'('c')",
    "/.env",
    "/100%?bad=%zz%ff%ED%A0%80%e2%82",
    "%20/a%00/%00/b%09c%20",
    "/Лампа/🙂?ключ=٤",
    "/long?" + "a=1&" * 400 + "x=document.cookie",
]
LOGIN_URLS = [
    "/login",
    "/API/Sign%49n",
    "/authors/1",
    "/session?x=--",
    "/shop?next=/login",
]
CLIENTS = [
    *["203.0.113.177"] * 7,
    *(
        "198.18.0.1",
        "198.18.64.9",
        "198.51.100.7",
        "192.0.2.300",
        "10.0.0.1",
        "172.31.255.255",
    ),
    *(
        "172.32.0.0",
        "010.0.0.1",
        "::1",
        "0:0::0:0001",
        "2001:db8::1",
        "gateway.example",
    ),
]
USER_AGENTS = ["Browser/1"] * 6 + [
    None,
    "",
    " - ",
    "sqlMAP/1",
    "Googlebot/2",
    "curl/8",
    "a Spider",
]
HOSTS = ["hub"] * 3 + ["desk-1", "DESK-1", "desk-2"]
PROGRAMS = [None, "", "PowerShell.exe", "cmd.exe", "Git.exe", "ÉDIT.exe", "édit.exe"]
COMMANDS = [
    None,
    "run -ENC abc",
    "run -e",
    "tool --Password = made-up monkey:1 token=",
    "copy C:\\Temp\\a.exe " + "x" * 480 + " secret=made-up",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "web_requests": _generate_requests(rng),
        "attack_windows": _windows(rng),
        "geo_ranges": _ranges(),
        "site_rules": _generate_site_rules(),
        "log_lines": _generate_logs(rng),
        "http_captures": _generate_captures(),
        "agent_events": _generate_events(rng),
        "ingest_batches": _generate_batches(rng),
        "host_polls": _generate_polls(rng),
        "file_events": _generate_file_changes(rng),
        "stored_alerts": _generate_alerts(rng),
        "alert_feedback": _generate_feedback(rng),
    }


def _random_timestamp(rng, span=1_500, step=15):
    """Return a coarse-grained timestamp near midnight, so ties and exact boundaries are common."""
    return at(rng.randrange(-span, span, step))


def _generate_requests(rng):
    rows = [
        {
            "ip": rng.choice(CLIENTS),
            "remote_user": rng.choice([None, "-"]),
            "ts": rng.choice(
                [_random_timestamp(rng)] * 8 + [None, at(rng.uniform(0, 400_000))]
            ),
            "method": rng.choice(["GET", "GET", " get", "Post\t", "TRACE", "HEAD"]),
            "url": rng.choice(URLS),
            "status": rng.choice([200, 200, 0, 400, 404, 499, 500]),
            "referrer": rng.choice([None, "", "-", "https://else.example/"]),
            "ua": rng.choice(USER_AGENTS),
        }
        for _ in range(500)
    ]
    rows += [
        {
            "ip": rng.choice(CLIENTS[:9]),
            "ts": rng.choice([_random_timestamp(rng, 240, 10)] * 9 + [None]),
            "method": rng.choice(["POST", "post "]),
            "url": rng.choice(LOGIN_URLS),
        }
        for _ in range(90)
    ]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 250


def _windows(rng):
    rows = [
        {
            "attacker_ip": rng.choice([*CLIENTS, None, "198.19.0.1"]),
            "start_ts": rng.choice([_random_timestamp(rng)] * 9 + [None]),
            "end_ts": _random_timestamp(rng),
            "attack_type": rng.choice(["sqli", "recon", "benign", None]),
        }
        for _ in range(40)
    ]
    multi_decade_window = {
        "attacker_ip": CLIENTS[0],
        "start_ts": at(-1e9),
        "end_ts": at(1e9),
    }
    return [multi_decade_window, *rows]


def _ranges():
    base_ip = (198 << 24) + (18 << 16)
    ip_ranges = [
        (base_ip - 2**20, base_ip + 2**20, "Wide", "WID"),
        (base_ip, base_ip + 1, "", "NAR"),
        (base_ip + 1, base_ip + 2, "Tied", "TIE"),
        (base_ip + 2**14, base_ip + 2**14 + 9, "Edge", None),
        (base_ip + 9, base_ip, "Reversed", "REV"),
        (10 << 24, (10 << 24) + 5, "Private", "PRV"),
    ]
    return [
        dict(zip(("ip_from", "ip_to", "country", "iso_code"), ip_range))
        for ip_range in ip_ranges
    ]


def _generate_site_rules():
    rules = [
        ("S-1", "Union", "sqli", 80, None, r"(?i)\bunion\b.select"),
        ("S-1", "", "sqli", 80, "query", r"'\s*OR"),
        ("S-2", None, "quiet", None, "referrer", "^$"),
        ("S-3", "Broken", "never", 99, "path", "(unclosed"),
        ("S-4", "Cookie", "never", 99, "cookie", "."),
        ("S-5", "Agent", "anonymous", -1, "ua", "^EMPTY_UA$"),
        ("S-6", "Flood", "fuzzing", 10, "query", "^([^&]*&){100}"),
        ("S-7", "Dead", "never", 10, "raw_url", "{{nowhere}}"),
    ]
    columns = ("rule_id", "name", "label", "severity", "target", "regex")
    return [dict(zip(columns, rule)) for rule in rules]


def _generate_logs(rng):
    def random_access_line():
        url = rng.choice(URLS) or "*"
        return make_access_line(
            url, rng.choice(CLIENTS), rng.randrange(0, 900, 30), status=404
        )

    login_lines = [
        make_access_line("/login", second=second, method="POST") for second in range(6)
    ]
    standard_lines = [
        '1.2.3.4 - eve [09/Mar/2025:17:04:05 +0530] "GET /common" 200 -',
        '1.2.3.4 - - [31/Feb/2025:17:04:05 +0000] "GET /no-day " 200 99999999999999999999 "" ""',
        '\t::1 - - [soon] "PUT /a"b HTTP/2" 500 +7 "r" "u a" trailing ',
        '1.2.3.4 - - [09/Mar/2025:17:04:05 +0000] "get /lower HTTP/1.1" 200 1',
        '1.2.3.4 - - [09/Mar/2025:17:04:05 +0000] "GET /cut',
        "  # indented comment",
        "\x00\ufffd junk",
        " ",
    ]
    structured_lines = [
        '{"client_ip": "5.6.7.8", "uri": "/.git/x", "status": "404", '
        '"ts": "2025-03-10T01:00:00+01:00"}',
        '{"ip": "", "url": null, "path": "/p", "status": 0, "bytes": "12", '
        '"method": "post", "ua": 7}',
        '{"URL": "/upper", "url": 0.0, "uri": "0", "user": "false", "ua": {"name": [1]}}',
        '{"url": "/naive", "timestamp": "2025-03-10T01:00:00", "referrer": false, "bytes": 1.5}',
        '{"url": "/bad-status", "status": "teapot"}',
        '{"url": "/trailing"} text',
        '{"url": "/cut',
        "{}",
        '[lb] 9.8.7.6 via pool "POST /login HTTP/1.1" 401 33',
        'edge fe80::1 via pool "GET /x" 200',
    ]
    csv_lines = [
        'URI, Status ,"path",Client_IP,time,User_Agent',
        '/ignored,200,"/a,""b""",1.1.1.1,2025-03-10T00:00:00Z,"Agent, Inc"',
        ",,/back\\slash,, 2025-03-10T00:00:00Z",
        "x,404,/.env,1.1.1.1,10/Mar/2025:00:00:00 -0700,",
        "x,200,/surplus,1.1.1.1,,,",
        'x,200,"/unclosed',
        "x,two,/bad-status",
        "# a comment is a record too",
        "",
    ]
    return log_lines(
        big=[random_access_line() for _ in range(150)]
        + login_lines[:3]
        + standard_lines,
        other=login_lines[3:] + login_lines[:1] * 2,
        burst=login_lines,
        mixed=structured_lines + standard_lines,
        table=csv_lines,
        header_only=["url,status", make_access_line("/a,b,c")],
        prices=["sku,amount", "a,1"],
        blank=["", "# nothing"],
    )


def _generate_captures():
    attack_capture = (
        "stray\r\nGET http://shop.example:81/a%2520b?x=1+2#top HTTP/1.1\r\n"
        "user-AGENT:  Tool/1 \r\n\r\n"
        "POST /form?a=1 HTTP/1.1\r\nUser-Agent:\r\n\r\nb=%27+or+1%3D1\r\nc=2\r\n\r\n"
        "PUT /item HTTP/1.1\r\n\r\nignored=body\r\n"
    )
    benign_capture = "two words\nPOST /bare\n\n%zz\nPOST /empty? HTTP/1.0\n\n\nGET\n/nowhere\nGETTER /x\n"
    return [
        {"label": "attack", "content": attack_capture},
        {"label": "benign", "content": benign_capture},
        {"label": "benign", "content": ""},
    ]


def _generate_events(rng):
    actions = ["logon_failed"] * 5 + ["process_start"] * 2
    actions += ["conn_open", "heartbeat", "file_churn", "persistence_add", "Heartbeat"]
    attrs = [
        None,
        '{"cpu_percent": 2, "ram_mb": 100.5, "count": 40, "window_seconds": 10, "laddr": "a:1"}',
        '{"cpu_percent": "9", "ram_mb": 7, "count": "40", "laddr": 5}',
        '{"cpu_percent": 2.5',
        "[1]",
    ]
    rows = [
        {
            "event_id": event_id,
            "ts": rng.choice(
                [_random_timestamp(rng, 150, 10)] * 5
                + [_random_timestamp(rng, 3_000, 300)] * 4
                + [None]
            ),
            "source": rng.choice(["agent_x", "agent_x", "agentXx"]),
            "host": rng.choice(HOSTS),
            "actor": rng.choice([None, "eve"]),
            "action": rng.choice(actions),
            "target": rng.choice([None, "", "share", "C:\\AppData\\" + "é" * 70]),
            "name": rng.choice(PROGRAMS),
            "parent_name": rng.choice([None, None, None, "WINWORD.EXE"]),
            "exe": rng.choice([None] * 5 + ["C:\\Users\\Public\\a.exe"]),
            "cmdline": rng.choice(COMMANDS),
            "remote_ip": rng.choice([None, "", "FE80::1", "fe80::1", " fe80::1"]),
            "remote_port": rng.choice([None, 443, 443, 4444]),
            "attrs_json": rng.choice(attrs),
        }
        for event_id in range(1, 400)
    ]
    null_ts_event = {
        "event_id": 400,
        "host": "ghost",
        "ts": None,
        "action": "heartbeat",
    }
    return rows + rng.choices(rows, k=40) + [null_ts_event] * 3


def _generate_batches(rng):
    rule_hits = [
        None,
        [],
        [{}],
        [{"id": "A", "name": "First", "severity": 60}, {"id": "B", "severity": 250}],
        [{"id": "A", "severity": 66.7}],
        [{"id": "C", "severity": "90"}],
        [{"id": "D", "severity": -20}],
    ]
    field_choices = {
        "host": [*HOSTS, ""],
        "agent_id": [None, "", "own-1", "own-2"],
        "actor": [None, "", "eve"],
        "target": [None, "", "share"],
        "name": PROGRAMS,
        "remote_ip": ["FE80::1", "fe80::1"],
        "pid": [None, 7, "7", 7.0],
        "rule_hits": rule_hits,
        "attrs": [
            None,
            {"cpu_percent": 1.5, "os": "Desk"},
            {"cpu_percent": "9", "ram_mb": 3, "os": 1},
        ],
    }

    def random_event():
        fields = {
            name: rng.choice(values)
            for name, values in field_choices.items()
            if rng.random() < 0.8
        }
        return {
            "action": rng.choice(["heartbeat", "process_start", "conn_open"]),
            **fields,
        }

    def random_weblog_record():
        url = rng.choice(URLS)
        rule_ids = rng.choice([None, [], ["EDGE-1", "EDGE-2"]])
        return {
            "ip": rng.choice(CLIENTS[:8]),
            "raw_url": url,
            "rule_ids": rule_ids,
            "host": None,
        }

    def random_second():
        return rng.randrange(0, 6_000, 300)

    rows = [
        make_posted_batch(
            *[random_event() for _ in range(5)],
            second=random_second(),
            agent_id=rng.choice([None, "relay"]),
        )
        for _ in range(40)
    ]
    rows += [
        make_posted_batch(
            *[random_weblog_record() for _ in range(8)],
            {},
            second=random_second(),
            route="weblog",
        )
        for _ in range(20)
    ]
    invalid_overrides = [
        {"action": 7},
        {"action": None},
        {"host": None},
        {"source": 1},
        {"pid": 4.5},
        {"pid": "-4"},
        {"pid": True},
        {"ts": 5},
        {"attrs": []},
        {"rule_hits": {}},
        {"rule_hits": ["A"]},
        {"rule_hits": [None]},
    ]
    rows += [
        make_posted_batch(random_event(), {"action": "x", **override})
        for override in invalid_overrides
    ]
    rows += [
        make_posted_batch({"Action": "x"}),
        make_posted_batch(None),
        make_posted_batch("x", route="weblog"),
        make_posted_batch(),
    ]
    rows += [
        make_posted_batch(*[{"action": "heartbeat"}] * size) for size in (1_000, 1_001)
    ]
    rows += [
        make_posted_batch(*[7] * 2_001, route="weblog"),
        make_posted_batch(random_event(), route="Agent"),
    ]
    bodies = [
        None,
        "",
        "[]",
        "null",
        '{"events": null}',
        '{"events": {}}',
        '{"Events": []}',
    ]
    bodies += [
        '{"events": []} x',
        '{"events": []}]',
        '{"events": []},{}',
        '{"events": [',
    ]
    bodies += ['{"events": 1, "events": []}', ' {"events": []}\n', "{'events': []}"]
    return rows + rows[:3] + [{"body": body} for body in bodies]


def _generate_polls(rng):
    def random_process():
        return {
            "pid": rng.choice([None, *range(8)]),
            "ppid": rng.choice([None, *range(9)]),
            "name": rng.choice([*PROGRAMS, "Excel.exe"]),
            "exe": rng.choice([None, "C:\\Windows\\Temp\\a.exe"]),
            "cmdline": rng.choice(
                [None, [], [None], ["run", None, "key:", "made-up", ""]]
            ),
            "username": rng.choice([None, "", "eve"]),
            "create_time": rng.choice([None, 1.0, 1.0, 2.0]),
        }

    def random_connection():
        return {
            "pid": rng.choice([None, *range(8)]),
            "status": rng.choice(["ESTABLISHED"] * 4 + ["established", None]),
            "local_ip": rng.choice([None, "10.0.0.1"]),
            "local_port": rng.choice([None, 5_000]),
            "remote_ip": rng.choice([None, "", "198.18.0.1", "198.18.0.1"]),
            "remote_port": rng.choice([None, 443, 443, 4444]),
        }

    def random_autorun():
        command = rng.choice([None, "", "WScript a.js", "C:\\Temp\\a token=made-up"])
        return {"hive": "HKCU", "name": rng.choice([None, "a"]), "command": command}

    def random_array(factory):
        return rng.choice(
            [None, [], [None]] + [[factory() for _ in range(rng.randrange(9))]] * 6
        )

    rows = []
    for _ in range(40):
        for collector, column, factory in [
            ("process", "processes", random_process),
            ("network", "connections", random_connection),
            ("autorun", "autoruns", random_autorun),
        ]:
            poll = {
                "host": rng.choice(HOSTS),
                "polled_at": _random_timestamp(rng, 600, 100),
            }
            rows.append({**poll, "collector": collector, column: random_array(factory)})
    process_chain = [
        {"pid": pid, "ppid": pid - 1, "name": f"p{pid}"} for pid in range(130)
    ]
    rows.append({"host": "deep", "collector": "process", "processes": process_chain})
    return rows + [
        {"collector": "eventlog", "polled_at": at(20), "event_xml": xml}
        for xml in _generate_event_logs()
    ]


def _generate_event_logs():
    def make_event_xml(code="4625", time="2025-03-10T00:00:00.0000009Z", data=""):
        system_xml = f"<System><EventID>{code}</EventID><TimeCreated SystemTime='{time}'/></System>"
        return f"<Event xmlns='urn:made-up'>{system_xml}<EventData>{data}</EventData></Event>"

    users_xml = "<Data Name='TargetUserName'/><Data>x</Data>"
    users_xml += "<Data Name='SubjectUserName'> a&amp;b</Data>"
    return [
        None,
        "",
        make_event_xml(data=users_xml) + "\r\n" + make_event_xml() * 4,
        make_event_xml("4624", "2025-03-09T23:59:59.999999Z")
        + make_event_xml("abc")
        + make_event_xml("", "soon")
        + make_event_xml(" 7 "),
        "<Event><EventData/></Event><Event><System/></Event>",
        "<e:Event xmlns:e='urn:made-up'><e:System><e:EventID>4720</e:EventID></e:System></e:Event>",
        make_event_xml(
            "4688", data="<Data Name='CommandLine'>run password=made-up</Data>"
        ),
        make_event_xml() + "<Event><Sys",
        make_event_xml(data="<Data Name='a'>&undefined;</Data>"),
    ]


def _generate_file_changes(rng):
    return [
        {
            "host": rng.choice(HOSTS),
            "ts": at(rng.randrange(-30, 30)),
            "event_type": rng.choice(["modified", "created", "Moved"]),
            "src_path": f"C:\\docs\\{i}",
            "is_directory": rng.random() < 0.1,
        }
        for i in range(1_300)
    ]


def _generate_alerts(rng):
    reasons = [
        None,
        "[]",
        '["a", "b", "c", "d"]',
        '["a", 1]',
        '["a", null]',
        '["cut',
        '"a"',
    ]
    evidence = [None, json.dumps({"actor": "eve"}), '{"actor": 5}', '{"actor": "cut']
    return [
        {
            "ts": rng.choice(
                [at(rng.randrange(-3_700, -3_600))] * 3
                + [_random_timestamp(rng, 3_000, 300)]
            ),
            "host": rng.choice(HOSTS),
            "rule_id": rng.choice(["EP-FILE-001", "EP-AUTH-001", "OTHER"]),
            "target": rng.choice(["share", "file_churn", "logon_failed"]),
            "severity": rng.choice(["CRITICAL", "HIGH", "MEDIUM", "high", "LOW"]),
            "score": rng.choice([10.0, 79.9, 80.0]),
            "status": rng.choice(["open", "open", "acknowledged"]),
            "reasons_json": rng.choice(reasons),
            "evidence_json": rng.choice(evidence),
        }
        for _ in range(150)
    ]


def _generate_feedback(rng):
    return [
        {
            "alert_id": rng.choice([1, rng.randrange(1, 170), rng.randrange(1, 170)]),
            "action": rng.choice(["open", "acknowledged", "false_positive", "Open"]),
            "remark": rng.choice([None, "seen\ntwice"]),
            "ts": _random_timestamp(rng, 30),
        }
        for _ in range(200)
    ]
