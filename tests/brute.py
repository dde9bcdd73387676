"""Plain-Python statements of the readings rules, used as test oracles.

They work one line at a time on small inputs and share no code with the
library, so agreement between the two is evidence that both are right.
"""

import json
import math
import re
from datetime import datetime, timedelta

TIME_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?(Z|[+-]\d\d:?[0-5]\d)?\Z")
NUM_RE = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\Z", re.I)
FIELDS = ["number", "JPtime", "TEMP", "utctime", "RH", "ip", "PPM", "Temperature", "data", "index_name", "ms"]
VALUES = [c for c in FIELDS if c not in ("number", "JPtime")]


class Written(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def strict_object(line):
    """The decoded line if it is exactly one JSON object, else None."""
    try:
        v = json.loads(line, parse_float=Written)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def text_of(v):
    """JSON text of a value, strings unquoted (None stays None)."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, Written):
        return v.text
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_time(text):
    """(wall clock, offset seconds or None) or None when invalid."""
    if text is None:
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off is None:
        return wall, None
    if off == "Z":
        return wall, 0
    digits = off[1:].replace(":", "")
    secs = int(digits[:2]) * 3600 + int(digits[2:]) * 60
    return wall, -secs if off[0] == "-" else secs


def to_float(text):
    if text is None or not NUM_RE.match(text):
        return None
    v = float(text.strip())
    return None if math.isnan(v) else v


def classify(line):
    """(status, source dict or None)."""
    if line is None or re.match(r"^\s*\Z", line):
        return "blank", None
    obj = strict_object(line)
    if obj is None:
        return "bad_json", None
    src = obj.get("_source")
    if not isinstance(src, dict):
        return "no_source", None
    jp, utc = text_of(src.get("JPtime")), text_of(src.get("utctime"))
    if not (jp or utc):
        return "no_time", src
    if src.get("number") is None:
        return "no_key", src
    if (jp and parse_time(jp) is None) or (utc and parse_time(utc) is None):
        return "bad_time", src
    return "accepted", src


def normalize(src, offsets="ignore", zero_is_missing=True):
    jp_t, utc_t = parse_time(text_of(src.get("JPtime")) or None), parse_time(text_of(src.get("utctime")) or None)
    if offsets == "ignore":
        jp = jp_t[0] if jp_t else None
        utc = utc_t[0] if utc_t else None
    else:
        jp = (jp_t[0] - timedelta(seconds=(jp_t[1] if jp_t[1] is not None else 9 * 3600)) + timedelta(hours=9)) if jp_t else None
        utc = (utc_t[0] - timedelta(seconds=utc_t[1] or 0)) if utc_t else None
    if jp is None:
        jp = utc + timedelta(hours=9)
    temp = to_float(text_of(src.get("TEMP")))
    temperature = to_float(text_of(src.get("Temperature")))
    if temp is None or (zero_is_missing and temp == 0):
        temp = temperature
    return {
        "number": text_of(src["number"]).upper(),
        "JPtime": jp,
        "TEMP": temp,
        "utctime": utc,
        "RH": to_float(text_of(src.get("RH"))),
        "ip": text_of(src.get("ip")),
        "PPM": to_float(text_of(src.get("PPM"))),
        "Temperature": temperature,
        "data": text_of(src.get("data")),
        "index_name": text_of(src.get("index_name")),
        "ms": text_of(src.get("ms")),
    }


def normalized(rows, missing_utc="null", **opts):
    """Accepted rows in arrival order as (file_name, line_no, reading dict)."""
    out = []
    last_utc = None
    for fn, ln, line in sorted(rows, key=lambda r: (r[0], r[1])):
        status, src = classify(line)
        if status != "accepted":
            continue
        r = normalize(src, **opts)
        if r["utctime"] is not None:
            last_utc = r["utctime"]
        elif missing_utc == "carry":
            r["utctime"] = last_utc
        elif missing_utc == "derive":
            r["utctime"] = r["JPtime"] - timedelta(hours=9)
        out.append((fn, ln, r))
    return out


def consolidate(rows, **opts):
    """rows: iterable of (file_name, line_no, line). Returns {key: row dict}."""
    out = {}
    for fn, ln, r in normalized(rows, **opts):
        key = (r["number"], r["JPtime"])
        if key not in out:
            out[key] = r
        else:
            cur = out[key]
            for c in VALUES:
                if cur[c] is None:
                    cur[c] = r[c]
    return out
