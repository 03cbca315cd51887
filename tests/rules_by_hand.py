"""The ingest rules as a table of questions, for comparison with the Spark plan.

Each entry names a reason and asks one question of the raw event; the first
question answered with yes gives the reason. Times are read by the standard
library, which knows the calendar.
"""

from __future__ import annotations

import hashlib
import json
from datetime import UTC, datetime

BLANKS = "".join(chr(c) for c in [*range(9, 14), 32, 160, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])
TOP = 2**31 - 1


def canonical(value) -> str:
    """Sorted, compact JSON; whole numbers without a fraction."""
    whole = json.loads(json.dumps(value), parse_float=lambda t: int(float(t)) if float(t).is_integer() else float(t))

    def ordered(v):
        if isinstance(v, dict):
            return {k: ordered(v[k]) for k in sorted(v, key=lambda k: k.encode("utf-16-be", "surrogatepass"))}
        return [ordered(x) for x in v] if isinstance(v, list) else v

    return json.dumps(ordered(whole), ensure_ascii=False, separators=(",", ":"))


def clean(event, name):
    value = event.get(name)
    return value.strip(BLANKS) if isinstance(value, str) else value


def instant(text):
    """UTC instant of a zoned date-time, or None; the standard library decides what exists."""
    body, zone = (text[:-1], "+00:00") if text.endswith("Z") else (text[:-6], text[-6:])
    body, dot, fraction = body.partition(".")
    digits = "".join("0" if c in "0123456789" else c for c in body)
    if digits not in ("0000-00-00T00:00:00", "0000-00-00T00:00")[: 1 if dot else 2] or dot and not (fraction.isascii() and fraction.isdigit()):
        return None
    try:
        return datetime.fromisoformat(f"{body}{':00' * (len(body) == 16)}.{fraction[:3]:0<3}{zone}").astimezone(UTC)
    except ValueError:
        return None


def zoned(text):
    return text.endswith("Z") or "".join("0" if c in "0123456789" else c for c in text[-6:]) in ("+00:00", "-00:00")


def milliseconds(value):
    """A duration as a whole number, or None where it isn't one within range."""
    if isinstance(value, str) and value.endswith("ms") and value[:-2].isascii() and value[:-2].isdigit():
        value = int(value[:-2])
    fits = isinstance(value, int | float) and not isinstance(value, bool) and value == value // 1 and 0 <= value <= TOP
    return int(value) if fits else None


def unusable(value):
    """Whether a value that may be left out was given but can't be used."""
    return value is not None and (not isinstance(value, str) or value == "" or "\0" in value)


QUESTIONS = [
    *(
        (reason, ask)
        for name in ("customer_id", "event_type")
        for reason, ask in (
            (f"missing_{name}", lambda e, name=name: clean(e, name) in (None, "")),
            (f"invalid_{name}", lambda e, name=name: unusable(clean(e, name))),
        )
    ),
    ("missing_occurred_at", lambda e: e.get("occurred_at") is None),
    ("invalid_occurred_at", lambda e: not isinstance(e["occurred_at"], str)),
    ("ambiguous_occurred_at", lambda e: not zoned(clean(e, "occurred_at"))),
    ("invalid_occurred_at", lambda e: instant(clean(e, "occurred_at")) is None),
    *((f"invalid_{name}", lambda e, name=name: unusable(clean(e, name))) for name in ("endpoint", "user_email", "plan")),
    ("invalid_metadata", lambda e: not isinstance(e.get("metadata") or {}, dict) or e.get("metadata") in ([], "", 0, False)),
    ("invalid_metadata", lambda e: "\0" in json.dumps(e.get("metadata"), ensure_ascii=False).replace("\\\\", "").replace("\\u0000", "\0")),
    ("invalid_duration_ms", lambda e: (d := (e.get("metadata") or {}).get("duration_ms")) is not None and milliseconds(d) is None),
    ("invalid_status", lambda e: unusable(clean(e.get("metadata") or {}, "status"))),
]


def normalize(raw):
    """(reason, fact, ingest hash) of one element; the latter two are None for a refused one."""
    if not isinstance(raw, dict):
        return "invalid_record", None, None
    for reason, ask in QUESTIONS:
        if ask(raw):
            return reason, None, None
    rest = dict(raw.get("metadata") or {})
    fact = {name: clean(raw, name) for name in ("customer_id", "event_type", "endpoint", "user_email", "plan")}
    fact["status"] = clean(rest, "status")
    fact["duration_ms"] = milliseconds(rest.get("duration_ms"))
    fact["occurred_at"] = instant(clean(raw, "occurred_at")).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    fact["metadata"] = {k: v for k, v in rest.items() if k not in ("status", "duration_ms")}
    return None, fact, hashlib.sha256(canonical(fact).encode()).hexdigest()


def parse_file(content: bytes):
    """List of elements, or the source failure name."""
    try:
        value = json.loads(content.decode().removeprefix("﻿"))
    except UnicodeDecodeError:
        return "invalid_utf8"
    except ValueError:
        return "invalid_json"
    return value if isinstance(value, list) else "root_not_array"
