"""Plain-Python restatement of the Bronze, Silver and Gold rules, row by row.

Used only by tests, on small tables, to check the Spark jobs against an
implementation that shares none of their code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\Z")


class _Dup(Exception):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Dup(k)
        out[k] = v
    return out


def _no_constants(name):
    raise ValueError(name)


def strict_object(body):
    if body is None:
        return None
    try:
        body.encode("utf-8")
        v = json.loads(body, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, _Dup, UnicodeError):
        return None
    return v if isinstance(v, dict) else None


def json_type(v, present=True):
    if not present:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_ts(s):
    if not isinstance(s, str):
        return None
    m = _TS.match(s)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def classify(msg, tenant, registry_pairs, registry_tenants):
    """Return (reason, envelope dict) for one feed message."""
    body = msg["body"]
    out = {"msg_id": msg["msg_id"], "tenant_id": msg["tenant_id"]}
    if body is None or body.strip(" \t\n\r\x0b\x0c") == "":
        return "EMPTY_BODY", out, None
    v = strict_object(body)
    if v is None:
        return "CORRUPT_JSON", out, None
    env = isinstance(v.get("payload"), dict)
    p = v["payload"] if env else v
    out["device_id"] = text(p.get("device_id")) if "device_id" in p else None
    if p.get("device_id") is None:
        return "MISSING_DEVICE_ID", out, p
    allowed = tenant["allowed_event_types"] if tenant else None
    et = text(v.get("event_type")) if env else None
    if et is None:
        et = registry_pairs.get((msg["tenant_id"], out["device_id"]))
    if et is None and tenant and msg["tenant_id"] not in registry_tenants and len(allowed) == 1:
        et = allowed[0]
    out["event_type"] = et
    if et is None:
        return "UNKNOWN_DEVICE", out, p
    if not allowed or et not in allowed:
        return "EVENT_TYPE_NOT_ALLOWED", out, p
    t = p.get("event_time_utc")
    if t is None:
        t = p.get("timestamp_utc")
    def first(*values):
        return next((x for x in values if x is not None), None)

    out.update({
        "site_id": first(text(v.get("site_id")) if env else None,
                         tenant["site_id_default"] if tenant else None),
        "event_id": first(text(v.get("event_id")) if env else None,
                          hashlib.sha256(f"{msg['tenant_id']}:{body}".encode()).hexdigest()),
        "event_time_utc": parse_ts(text(t)),
        "ingest_time_utc": msg["arrival_time"],
        "ingest_date": msg["arrival_time"].astimezone(dt.timezone.utc).date(),
        "schema_version": et.rsplit(".", 1)[-1],
        "source_id": first(text(v.get("source_id")) if env else None, msg["source_id"],
                           "default_source"),
        "payload": body,
    })
    return None, out, p


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def violations(event_type, p, event_time, rules):
    names = set()
    mine = [r for r in rules if r["event_type"] == event_type]
    declared = {r["field"] for r in mine if r["field"]}
    for r in mine:
        f, check = r["field"], r["check"]
        present = f is not None and f in p and p[f] is not None
        val = p.get(f) if f else None
        failed = False
        if f is None and check != "closed":
            continue
        if check in ("not_null", "required"):
            failed = not present
        elif check == "type":
            want = "string" if r["field_type"] == "string" else "number"
            ok = isinstance(val, str) if want == "string" else _is_num(val)
            failed = present and not ok
        elif check == "min_length":
            failed = r["min_length"] is not None and isinstance(val, str) and len(val) < r["min_length"]
        elif check == "minimum":
            failed = r["min_value"] is not None and _is_num(val) and val < r["min_value"]
        elif check == "maximum":
            failed = r["max_value"] is not None and _is_num(val) and val > r["max_value"]
        elif check == "between":
            if _is_num(val) and not (isinstance(val, float) and math.isnan(val)):
                lo, hi = r["min_value"], r["max_value"]
                failed = (lo is not None and val < lo) or (hi is not None and val > hi)
            else:
                failed = not r["allow_null"]
        elif check == "closed":
            failed = bool(set(p) - declared)
        elif check == "timestamp":
            failed = parse_ts(val) is None
        elif check == "optional":
            failed = False
        else:
            raise ValueError(check)
        if failed:
            names.add(r["rule_name"])
    if event_time is None:
        names.add("event_time_invalid")
    return sorted(names)


def run(feed, tenants, registry, rules):
    """Return bronze, bronze_dlq, silver, quarantine as lists of dicts."""
    tmap = {t["tenant_id"]: t for t in tenants}
    pairs = {}
    for r in registry:
        pairs.setdefault((r["tenant_id"], r["device_id"]), r["event_type"])
    reg_tenants = {r["tenant_id"] for r in registry}
    bronze, dlq, silver, quarantine = [], [], [], []
    for m in feed:
        reason, out, p = classify(m, tmap.get(m["tenant_id"]), pairs, reg_tenants)
        if reason:
            dlq.append({**out, "reason_code": reason})
            continue
        bronze.append(out)
        v = violations(out["event_type"], p, out["event_time_utc"], rules)
        if v:
            quarantine.append({**out, "violations": v})
            continue
        fields = {r["field"] for r in rules if r["event_type"] == out["event_type"] and r["field"]}
        row = dict(out)
        for f in ("temperature_f", "humidity_pct", "battery_pct"):
            row[f] = float(p[f]) if f in fields and _is_num(p.get(f)) else None
        for f in ("firmware_version", "sensor", "serial_number"):
            row[f] = p[f] if f in fields and isinstance(p.get(f), str) else None
        silver.append(row)
    return bronze, dlq, silver, quarantine


def curate(silver):
    best = {}
    for r in silver:
        k = (r["tenant_id"], r["event_id"])
        if k not in best or (r["ingest_time_utc"], r["msg_id"]) < (best[k]["ingest_time_utc"], best[k]["msg_id"]):
            best[k] = r
    return list(best.values())
