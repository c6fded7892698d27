"""Plain-Python, row-at-a-time readings of the rules, used as brute-force expectations."""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\Z"
)
REQ = "requirement failed: "


def instant(text):
    """ISO-8601 instant to a naive UTC datetime in milliseconds, or None."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                        int((fr or "0")[:3].ljust(3, "0")) * 1000)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    return t


def instant_or_millis(text):
    if text is not None and re.fullmatch(r"\d{1,18}", text):
        return EPOCH + dt.timedelta(milliseconds=int(text))
    return instant(text)


def json_fields(payload: bytes, fields):
    """The fields as text, or None when the payload is not one object with them all."""
    try:
        obj = json.loads(bytes(payload).decode("utf-8"), parse_constant=_reject)
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in fields:
        v = obj.get(name)
        if v is None or isinstance(v, (dict, list)):
            return None
        out[name] = ("true" if v else "false") if isinstance(v, bool) else (v if isinstance(v, str) else str(v))
    return out


def _reject(_):
    raise ValueError("non-standard constant")


def entry_error(payload: bytes, attributes: dict):
    p = json_fields(payload, ["id", "entry_time", "license_plate", "state", "make", "model",
                              "vehicle_type", "weight_type", "toll", "tag"])
    if p is None:
        return "invalid json"
    if instant_or_millis(attributes.get("entry_time")) is None:
        return "invalid entry_time attribute"
    if p["id"] == "":
        return REQ + "Toll booth id is empty"
    if instant(p["entry_time"]) is None:
        return "invalid entry_time"
    if p["license_plate"] == "":
        return REQ + "License plate number is empty"
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", p["toll"]):
        return "invalid toll"
    return None


def exit_error(payload: bytes, attributes: dict):
    p = json_fields(payload, ["id", "exit_time", "license_plate"])
    if p is None:
        return "invalid json"
    if instant_or_millis(attributes.get("exit_time")) is None:
        return "invalid exit_time attribute"
    if p["id"] == "":
        return REQ + "Toll booth id is empty"
    if instant(p["exit_time"]) is None:
        return "invalid exit_time"
    if p["license_plate"] == "":
        return REQ + "License plate number is empty"
    return None


def registration_error(payload: bytes, attributes: dict):
    p = json_fields(payload, ["id", "license_plate", "expired"])
    if p is None:
        return "invalid json"
    e = p["expired"]
    if not re.fullmatch(r"[+-]?\d+", e) or not (-(2**31) <= int(e) < 2**31):
        return "invalid expired"
    if int(e) < 0:
        return REQ + f"Field 'expired' must be positive but was '{int(e)}'"
    if p["id"] == "":
        return REQ + "Vehicle registration id is empty"
    if instant_or_millis(attributes.get("registration_time")) is None:
        return "invalid registration_time attribute"
    if p["license_plate"] == "":
        return REQ + "License plate number is empty"
    return None


def tokens(line: str):
    if line == "":
        return [""]
    trimmed = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", line)
    if trimmed == "":
        return []
    return re.split(r"[ \t\n\x0b\f\r]+", trimmed)


def streamed_sessions(rows, gap, lateness):
    """Record-at-a-time session operator over (time, user, activity) rows in arrival order.

    Returns final sessions as (user, start, end, {timing: [(t, activity)]}, all items).
    """
    open_, done, wm = {}, [], None

    def emit(s, timing):
        s["emitted"][timing] += s["pending"]
        s["pending"] = []

    for t, user, act in rows:
        w = wm
        if w is not None:
            for u, sessions in open_.items():
                keep = []
                for s in sessions:
                    if s["end"] <= w and s["pending"]:
                        emit(s, "on_time")
                    (done.append((u, s)) if s["end"] + lateness <= w else keep.append(s))
                open_[u] = keep
        if not (w is not None and w >= t + gap + lateness):
            sessions = open_.setdefault(user, [])
            hit = [s for s in sessions if s["start"] < t + gap and t < s["end"]]
            merged = {
                "start": min([t] + [s["start"] for s in hit]),
                "end": max([t + gap] + [s["end"] for s in hit]),
                "pending": sum([s["pending"] for s in hit], []) + [(t, act)],
                "emitted": {k: sum([s["emitted"][k] for s in hit], []) for k in ("on_time", "late")},
                "all": sum([s["all"] for s in hit], []) + [(t, act)],
            }
            open_[user] = [s for s in sessions if s not in hit] + [merged]
            if w is not None and merged["end"] <= w:
                emit(merged, "late")
        wm = t if wm is None else max(wm, t)
    for u, sessions in open_.items():
        for s in sessions:
            if s["pending"]:
                emit(s, "on_time")
            done.append((u, s))
    return [(u, s["start"], s["end"], s["emitted"], s["all"]) for u, s in done]
