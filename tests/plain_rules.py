"""A plain-Python statement of the response rules, used as a brute-force
check of the Spark transform on small tables."""

import hashlib
import json
import math
from datetime import timezone

OK = 200


class _Float:
    def __init__(self, text):
        self.text = text


def _no_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_float=_Float, parse_constant=_no_constant)


def leading_object(text):
    """The leading JSON object of ``text`` (after white space), else None."""
    if text is None:
        return None
    s = text.lstrip(" \t\n\r")
    try:
        value, _ = _DECODER.raw_decode(s)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def int_literal(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def number(v):
    if isinstance(v, _Float):
        f = float(v.text)
        return f if math.isfinite(f) else None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return None


def h(seed, salt, location_id, poll_ts):
    micros = _micros(poll_ts)
    digest = hashlib.md5(f"{seed}|{salt}|{location_id}|{micros}".encode()).hexdigest()
    return int(digest[:8], 16)


def _micros(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    delta = ts - ts.replace(year=1970, month=1, day=1, hour=0, minute=0, second=0, microsecond=0)
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


def plain(x):
    r = repr(float(x))
    if "e" not in r:
        return r
    import numpy as np
    return np.format_float_positional(x, unique=True, trim="0")


def classify(rows, points, seed=42):
    """rows: dicts of landed responses; points: {location_id: (name, lat, lon)}.
    Returns {msg_id: ('reading', values) | ('reject', reason, poll_ts)}."""
    unique = {}
    for r in rows:
        unique.setdefault(r["msg_id"], r)
    cycle = {}
    for r in unique.values():
        if r["poll_ts"] is not None:
            k = (r["collector_id"], r["cycle_seq"])
            cycle[k] = min(cycle.get(k, r["poll_ts"]), r["poll_ts"])
    out = {}
    for m, r in unique.items():
        poll = r["poll_ts"] or cycle.get((r["collector_id"], r["cycle_seq"])) or r["landed_ts"]
        status = r["status_code"]
        obj = leading_object(r["body"]) if status == OK else None
        seg = obj.get("flowSegmentData") if obj is not None else None
        reason = None
        if status is None:
            reason = "transport_error"
        elif status != OK:
            reason = "http_status"
        elif obj is None:
            reason = "malformed_json"
        else:
            cur = int_literal(seg.get("currentSpeed")) if isinstance(seg, dict) else None
            ff_raw = seg.get("freeFlowSpeed") if isinstance(seg, dict) else None
            ff = int_literal(ff_raw)
            if (not isinstance(seg, dict) or cur is None or "freeFlowSpeed" not in seg
                    or (cur > 0 and ff is None)):
                reason = "bad_field"
            elif r["location_id"] not in points:
                reason = "unknown_location"
        if reason:
            out[m] = ("reject", reason, poll)
            continue
        name, lat, lon = points[r["location_id"]]
        speed = cur + (h(seed, "speed", r["location_id"], poll) % 5) - 2 if cur > 5 else cur
        if speed > 0:
            count = abs(int(ff / speed * 20) + (h(seed, "count", r["location_id"], poll) % 7) - 3)
        else:
            count = 100
        coords = f"{plain(lat)}, {plain(lon)}" if lat is not None and lon is not None else None
        out[m] = ("reading", (r["location_id"], poll, name, lat, lon, coords, cur, ff, speed, count,
                              int_literal(seg.get("currentTravelTime")), number(seg.get("confidence"))))
    return out
