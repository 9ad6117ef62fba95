"""Row-by-row reference implementations for results that are hard to express in SQL."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus, urlsplit
from xml.etree import ElementTree

TEN_MINUTES = timedelta(minutes=10)


def fused_score(rule_severity, ml_prob=0.0, anomaly=0.0, novel=False):
    score = 0.6 * (rule_severity or 0) + 25 * ml_prob + 10 * anomaly + 5 * novel
    score += 10 * (rule_severity is not None and ml_prob >= 0.7)
    return float(
        Decimal(repr(min(max(score, 0), 100))).quantize(Decimal("0.1"), ROUND_HALF_UP)
    )


def score_to_level(score):
    return ["INFO", "LOW", "MEDIUM", "HIGH", "CRITICAL"][min(int(score // 20), 4)]


def captured_requests(captures):
    for capture in captures:
        chunks = re.split(
            r"\n(?=(?:GET|POST|PUT|DELETE|HEAD|OPTIONS)\s)", capture["content"]
        )
        requests = [
            chunk.strip()
            for chunk in chunks
            if len(chunk.strip().split("\n")[0].split()) > 1
        ]
        for request_no, text in enumerate(requests, start=1):
            request_line, *lines = text.split("\n")
            method = request_line.split()[0].upper()
            target = urlsplit(request_line.split()[1])
            header_end = next(
                (i for i, line in enumerate(lines) if line in ("", "\r")), len(lines)
            )
            form_body = (
                "\n".join(lines[header_end:]).strip() if method == "POST" else ""
            )
            query = "&".join(filter(None, [target.query, form_body]))
            url = f"{target.path}?{query}" if query else target.path
            user_agents = [
                line[11:].strip()
                for line in lines
                if line.lower().startswith("user-agent:")
            ]
            yield {
                "capture_id": capture["capture_id"],
                "request_no": request_no,
                "method": method,
                "url": url,
                "query": query,
                "decoded_url": unquote_plus(url),
                "ua": [*user_agents, "Mozilla/5.0"][0],
                "label": capture["label"],
            }


def security_events(polls):
    actions_by_code = {
        4624: "logon_success",
        4625: "logon_failed",
        4688: "process_created_audit",
        4720: "user_account_created",
        4732: "group_member_added",
    }
    for poll in (poll for poll in polls if poll["collector"] == "eventlog"):
        try:
            root = ElementTree.fromstring(f"<all>{poll['event_xml'] or ''}</all>")
        except ElementTree.ParseError:
            continue
        for item_no, event in enumerate(root.findall("{*}Event"), start=1):
            code = event.findtext("{*}System/{*}EventID", "").strip() or "0"
            if event.find("{*}System") is None or not code.isdigit():
                continue
            try:
                time_created = event.find("{*}System/{*}TimeCreated")
                ts = datetime.fromisoformat(time_created.get("SystemTime"))
            except (AttributeError, TypeError, ValueError):
                ts = poll["polled_at"]
            named_data = [
                data
                for data in event.findall("{*}EventData/{*}Data")
                if data.get("Name")
            ]
            users = [
                data.text
                for name in ("TargetUserName", "SubjectUserName")
                for data in named_data
                if data.get("Name") == name and data.text
            ]
            yield {
                "poll_id": poll["poll_id"],
                "item_no": item_no,
                "host": poll["host"],
                "ts": ts,
                "event_code": int(code),
                "action": actions_by_code.get(int(code), "eventlog_entry"),
                "target": f"EventID:{int(code)}",
                "actor": [*users, "SYSTEM"][0],
                "attrs": [
                    {"name": data.get("Name"), "value": data.text or ""}
                    for data in named_data
                ],
                "watched": int(code) in actions_by_code
                and poll["polled_at"] - ts <= timedelta(seconds=20),
            }


def _is_agent_event(event):
    def optional_fields_valid(names, predicate):
        return all(
            event.get(name) is None or predicate(event[name]) for name in names.split()
        )

    def is_integer_like(value):
        if type(value) is str:
            return value.isdigit()
        return type(value) in (int, float) and value % 1 == 0

    return (
        type(event.get("action")) is str
        and all(type(event.get(name, "")) is str for name in ("source", "host"))
        and optional_fields_valid(
            "pid ppid remote_port local_severity", is_integer_like
        )
        and optional_fields_valid(
            "ts actor target name parent_name exe", lambda value: type(value) is str
        )
        and optional_fields_valid(
            "cmdline remote_ip agent_id", lambda value: type(value) is str
        )
        and optional_fields_valid("attrs", lambda value: type(value) is dict)
        and optional_fields_valid(
            "rule_hits",
            lambda hits: type(hits) is list and {*map(type, hits)} <= {dict},
        )
    )


def batch_verdict(batch):
    """Validate a batch and return its verdict and event count."""
    max_events = {"agent": 1_000, "weblog": 2_000}.get(batch["route"])
    if max_events is None:
        return "bad_route", None
    try:
        events = json.loads(batch["body"]).get("events")
    except (AttributeError, TypeError, ValueError):
        return "bad_json", None
    if type(events) is not list:
        return "no_events", None
    if len(events) > max_events:
        return "too_many", len(events)
    is_weblog = batch["route"] == "weblog"
    is_valid = all(
        type(event) is dict and (is_weblog or _is_agent_event(event))
        for event in events
    )
    return "ok" if is_valid else "bad_event", len(events)


def accepted_events(batches, route):
    """Yield ``(batch, body, event_no, event)`` from the route's valid batches in arrival order."""
    for batch in sorted(
        batches, key=lambda batch: (batch["received_at"], batch["batch_id"])
    ):
        if batch["route"] == route and batch_verdict(batch)[0] == "ok":
            body = json.loads(batch["body"])
            for event_no, event in enumerate(body["events"], start=1):
                yield batch, body, event_no, event


def scored_agent_events(batches):
    """Yield scored non-heartbeat events in order, each with its first matched rule ID, if any."""
    seen = set()
    for batch, _, event_no, event in accepted_events(batches, "agent"):
        action, host, hits = (
            event["action"],
            event.get("host", "localhost"),
            event.get("rule_hits"),
        )
        if action == "heartbeat":
            continue
        entity = (
            event.get({"process_start": "name", "conn_open": "remote_ip"}.get(action))
            or ""
        )
        novel = bool(entity) and (host, action, entity.lower()) not in seen
        seen.add((host, action, entity.lower()))
        raw_severities = [hit.get("severity") for hit in hits or []]
        severity = max(
            (s if type(s) in (int, float) else 50 for s in raw_severities), default=None
        )
        score = fused_score(severity, novel=novel)
        reasons = [
            f"{h.get('id', 'RULE')}: {h.get('name', 'Signature match')}"
            for h in hits or []
        ]
        reasons += ["Novel activity: first time seen on this endpoint"] * novel
        row = {
            "batch_id": batch["batch_id"],
            "event_no": event_no,
            "ts": batch["received_at"],
            "source": event.get("source", "agent_unknown"),
            "host": host,
            "actor": event.get("actor") or "unknown",
            "action": action,
            "target": event.get("target") or "",
            "novel": novel,
            "score": score,
            "label": "attack" if score >= 60 else "benign",
            "reasons": reasons or ["Routine benign activity"],
        }
        yield row, hits[0].get("id", "RULE") if hits else None


def agent_alerts(batches):
    sessions_by_key = defaultdict(list)
    for event, rule_id in scored_agent_events(batches):
        if rule_id is not None and event["score"] >= 40:
            sessions = sessions_by_key[
                event["host"], rule_id, event["target"] or event["action"]
            ]
            if not sessions or event["ts"] - sessions[-1][-1]["ts"] > TEN_MINUTES:
                sessions.append([])
            sessions[-1].append(event)
    return [
        {
            **dict(zip(("host", "rule_id", "target"), key)),
            **{name: session[0][name] for name in ("batch_id", "event_no", "score")},
            "first_ts": session[0]["ts"],
            "last_ts": session[-1]["ts"],
            "hit_count": len(session),
            "severity": score_to_level(session[0]["score"]),
            "status": "open",
        }
        for key, key_sessions in sessions_by_key.items()
        for session in key_sessions
    ]


def alert_notifications(batches):
    """Yield HIGH and CRITICAL agent alerts, flagging those that pass the rate limit as sent."""
    event_key = itemgetter("batch_id", "event_no")
    reasons_by_event = {
        event_key(event): event["reasons"] for event, _ in scored_agent_events(batches)
    }
    urgent_alerts = [
        alert for alert in agent_alerts(batches) if alert["severity"] != "MEDIUM"
    ]
    last_sent_ts = None
    for alert in sorted(
        urgent_alerts, key=itemgetter("first_ts", "batch_id", "event_no")
    ):
        ts = alert.pop("first_ts")
        sent = last_sent_ts is None or ts - last_sent_ts >= timedelta(seconds=5)
        last_sent_ts = ts if sent else last_sent_ts
        del alert["last_ts"], alert["hit_count"], alert["status"]
        top_reasons = reasons_by_event[event_key(alert)][:3]
        yield {**alert, "ts": ts, "top_reasons": top_reasons, "sent": sent}


def host_changes(batches, poll_seconds=3):
    """Yield host changes by rebuilding the full registry at the first poll after each batch."""
    epoch = datetime.fromtimestamp(0, UTC)
    interval = timedelta(seconds=poll_seconds)
    last_heartbeats = {}
    poll_times = {
        epoch - (epoch - batch["received_at"]) // interval * interval
        for batch in batches
    }
    for poll_time in sorted(poll_times):
        for host in host_registry(
            [batch for batch in batches if batch["received_at"] <= poll_time]
        ):
            del host["status"], host["os"]
            previous_heartbeat, last_heartbeats[host["host"]] = (
                last_heartbeats.get(host["host"]),
                host["last_heartbeat"],
            )
            if previous_heartbeat != host["last_heartbeat"]:
                change_type = "heartbeat" if previous_heartbeat else "registered"
                yield {
                    **host,
                    "seen_at": poll_time,
                    "change_type": change_type,
                    "previous_heartbeat": previous_heartbeat,
                }


def host_registry(batches):
    events_by_host = defaultdict(list)
    for batch, body, _, event in accepted_events(batches, "agent"):
        agent_id = event.get("agent_id") or body.get("agent_id")
        events_by_host[event.get("host", "localhost")].append(
            (batch["received_at"], agent_id, event)
        )
    for host, events in events_by_host.items():
        heartbeats = [
            {**(event.get("attrs") or {}), "agent": agent_id}
            for _, agent_id, event in reversed(events)
            if event["action"] == "heartbeat"
        ]
        yield {
            "host": host,
            "agent_id": _first_of_type(heartbeats, "agent", str) or events[0][1],
            "last_heartbeat": events[-1][0],
            "status": "active",
            "cpu_percent": _first_of_type(heartbeats, "cpu_percent", float, int),
            "ram_mb": _first_of_type(heartbeats, "ram_mb", float, int),
            "os": _first_of_type(heartbeats, "os", str),
        }


def _first_of_type(records, field, *types):
    return next(
        (types[0](r[field]) for r in records if type(r.get(field)) in types), None
    )


def churn_trigger_ids(changes, threshold=40, window_seconds=10):
    """Yield the IDs of the file changes at which a host reaches the burst threshold."""
    pending_by_host = defaultdict(list)
    for change in sorted(
        changes, key=lambda change: (change["ts"], change["change_id"])
    ):
        if not change["is_directory"]:
            window_start = change["ts"] - timedelta(seconds=window_seconds)
            timestamps = [
                ts for ts in pending_by_host[change["host"]] if ts >= window_start
            ] + [change["ts"]]
            pending_by_host[change["host"]] = (
                timestamps if len(timestamps) < threshold else []
            )
            if len(timestamps) == threshold:
                yield change["change_id"]


def roc_auc(rows, score_column):
    """Return the fraction of attack/benign pairs ranked correctly, counting ties as half."""
    attack_scores = [row[score_column] for row in rows if row["y"] == 1]
    benign_scores = [row[score_column] for row in rows if row["y"] == 0]
    concordant_pairs = sum(
        (attack > benign) + (attack == benign) / 2
        for attack in attack_scores
        for benign in benign_scores
    )
    return concordant_pairs / (len(attack_scores) * len(benign_scores))
