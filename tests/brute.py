"""Plain-Python versions of the decoders, used as brute-force expectations."""

from __future__ import annotations

import json
import math
import re

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _reject_constant(name):
    raise ValueError(name)


def strict_metric(payload: bytes | None):
    """(reason, fields) where reason is None for a valid record."""
    if payload is None:
        return "null", None
    if len(payload) == 0:
        return "empty", None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "syntax", None
    if not isinstance(obj, dict):
        return "syntax", None
    names = ("timestamp", "component_id", "value", "unit")
    if any(n not in obj for n in names):
        return "missing_field", None

    def number(v):
        if v is None:
            return True, math.nan
        if isinstance(v, bool):
            return False, None
        if isinstance(v, (int, float)):
            return True, float(v)
        if isinstance(v, str) and JSON_NUMBER.fullmatch(v):
            return True, float(v)
        return False, None

    ok_t, ts = number(obj["timestamp"])
    ok_v, val = number(obj["value"])
    if not (ok_t and ok_v and isinstance(obj["component_id"], str) and isinstance(obj["unit"], str)):
        return "wrong_type", None
    return None, {"event_time": ts, "component_id": obj["component_id"], "value": val, "unit": obj["unit"]}


def lenient_metric(payload: bytes | None):
    """None when the dashboard reader would fail, else (component_id, value, has_value)."""
    if payload is None or len(payload) == 0:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    cid = obj.get("component_id", "")
    if cid is None:
        cid_text = None
    elif isinstance(cid, str):
        cid_text = cid
    elif isinstance(cid, float) and not math.isfinite(cid):
        cid_text = "NaN" if math.isnan(cid) else ("Infinity" if cid > 0 else "-Infinity")
    else:
        cid_text = json.dumps(cid, separators=(",", ":"))
    if "value" not in obj:
        return cid_text, 0.0, False
    v = obj["value"]
    if isinstance(v, bool) or v is None:
        val = None
    elif isinstance(v, (int, float)):
        val = float(v)
    elif isinstance(v, str) and JSON_NUMBER.fullmatch(v):
        val = float(v)
    else:
        val = None
    return cid_text, val, True


def strict_alert(payload: bytes | None):
    if payload is None or len(payload) == 0:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("timestamp")
    if not isinstance(ts, int) or isinstance(ts, bool) or not (-(2 ** 63) <= ts < 2 ** 63):
        return None
    if not all(isinstance(obj.get(n), str) for n in ("component_id", "severity", "message")):
        return None
    return ts, obj["component_id"], obj["severity"], obj["message"]


def object_fields(payload: bytes | None):
    """Top-level fields of a standard JSON object as text, else None."""
    if payload is None or len(payload) == 0:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out


# --- record-level brute force over pyarrow rows ---------------------------------

def distinct_positions(rows):
    """One row per (topic, partition, offset), first seen wins (copies are identical)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def micros(ts):
    import datetime as dt
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    d = ts - epoch
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def decoded_readings(rows):
    """Valid strict readings: dicts with position, record_key, record_us, value, component_id."""
    out = []
    for r in distinct_positions(rows):
        reason, f = strict_metric(r["value"])
        if reason is not None:
            continue
        key = r["key"].decode("utf-8", errors="replace") if r["key"] is not None else None
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                    "record_key": key, "record_us": micros(r["timestamp"]),
                    "component_id": f["component_id"], "value": f["value"],
                    "host": host_of(r.get("headers"))})
    return out


def host_of(headers):
    if not headers:
        return None
    for h in headers:
        if h["key"] == "host":
            return h["value"].decode("utf-8", errors="replace") if h["value"] is not None else None
    return None


def window_start_us(us, seconds):
    size = seconds * 1_000_000
    return us - (us % size)


def stats(values):
    n = len(values)
    s = sum(values)
    if any(math.isnan(v) for v in values):
        mn = mx = math.nan
    else:
        mn, mx = min(values), max(values)
    return n, s, mn, mx, s / n


def window_stats(readings, seconds, by_host=False):
    groups = {}
    for r in readings:
        if r["record_key"] is None:
            continue
        k = ((r["host"],) if by_host else ()) + (r["record_key"], window_start_us(r["record_us"], seconds))
        groups.setdefault(k, []).append(r["value"])
    return {k: stats(v) for k, v in groups.items()}


def replay(readings, seconds, grace):
    """(late rows, closed window stats keyed by (partition, key, start))."""
    by_part = {}
    for r in readings:
        if r["record_key"] is None:
            continue
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    late, kept = [], {}
    finals = {}
    for part, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        t = None
        for r in rs:
            t = r["record_us"] if t is None else max(t, r["record_us"])
            start = window_start_us(r["record_us"], seconds)
            if start + (seconds + grace) * 1_000_000 <= t:
                late.append((r, t))
            else:
                kept.setdefault((r["partition"], r["record_key"], start), []).append(r["value"])
        finals[part[1]] = t
    closed = {k: stats(v) for k, v in kept.items()
              if k[2] + (seconds + grace) * 1_000_000 <= finals[k[0]]}
    return late, closed


def same(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b
