"""Timestamp parsing and formatting for loosely written ISO times.

Dump times come as ``y-M-dTH:m:s`` with an optional fraction of up to six
digits and an optional ``Z``, ``+hh:mm`` or ``+hhmm`` offset. A bare cast is
too lenient (it accepts a space separator, a date alone or seven fraction
digits), so every parse is gated by ``TIME_PATTERN`` first and then done with
``try_cast``, which also rejects impossible dates such as February 30.

All results are ``timestamp_ntz`` wall-clock values computed by arithmetic on
the parsed offset, so the session time zone never changes a result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: 4-digit year, 1-2 digit month, day, hour, minute and second,
# 'T' or 't' between date and time, optional 1-6 fraction digits, optional
# offset Z, +hh:mm or +hhmm. \z anchors at the very end (no trailing newline).
TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[Tt]\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"

OFFSET_PATTERN = r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)\z"

# Fixed offset of Japan time, in hours and seconds.
JST_HOURS = 9
JST_SECONDS = JST_HOURS * 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(text) -> Column:
    """True when ``text`` is a time in an accepted layout, false otherwise (null stays null)."""
    return wall_clock(text).isNotNull()


def wall_clock(text) -> Column:
    """Parse ``text`` to its written wall-clock time, dropping any offset unconverted.

    Invalid, empty or null text gives null.
    """
    text = _col(text)
    written = F.regexp_replace(F.upper(text), OFFSET_PATTERN, "")
    return F.when(text.rlike(TIME_PATTERN), written.try_cast("timestamp_ntz"))


def offset_seconds(text) -> Column:
    """Offset written at the end of a valid time, in seconds east of UTC; null if none."""
    text = _col(text)
    off = F.regexp_extract(text, OFFSET_PATTERN, 1)
    digits = F.regexp_replace(off, ":", "")
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.substring(digits, 4, 2).cast("int")
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return (
        F.when(off == "", F.lit(None).cast("int"))
        .when(off == "Z", F.lit(0))
        .otherwise(sign * (hours * 3600 + minutes * 60))
    )


def shift_seconds(ts, seconds) -> Column:
    """``ts`` plus ``seconds`` (column or int) on a timestamp_ntz."""
    seconds = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", seconds, _col(ts))


def instant_utc(text, default_offset_seconds: int) -> Column:
    """The instant ``text`` denotes, as UTC wall-clock time.

    An explicit offset is honoured; offset-free text is read at
    ``default_offset_seconds`` (0 for UTC, ``JST_SECONDS`` for Japan time).
    """
    text = _col(text)
    off = F.coalesce(offset_seconds(text), F.lit(default_offset_seconds))
    return shift_seconds(wall_clock(text), -off)


def utc_to_jst(ts) -> Column:
    """Treat a wall-clock time as UTC and give Japan wall-clock time (plus nine hours)."""
    return F.timestamp_add("HOUR", F.lit(JST_HOURS), _col(ts))


def jst_to_utc(ts) -> Column:
    """Japan wall-clock time to UTC wall-clock time (minus nine hours)."""
    return F.timestamp_add("HOUR", F.lit(-JST_HOURS), _col(ts))


def format_micros(ts) -> Column:
    """Render ``yyyy-MM-ddTHH:mm:ss.ffffff`` with exactly six fraction digits, no offset.

    Built from the zone-free string form of ``timestamp_ntz``, so it does not
    depend on the session time zone.
    """
    s = _col(ts).cast("timestamp_ntz").cast("string")
    base = F.regexp_replace(F.substring_index(s, ".", 1), " ", "T")
    frac = F.rpad(F.regexp_extract(s, r"\.(\d+)$", 1), 6, "0")
    return F.when(s.isNotNull(), F.concat(base, F.lit("."), frac))


def localize(ts, zone_suffix: str) -> Column:
    """Six-digit text of ``ts`` with a zone suffix such as ``+09:00`` or ``+00:00``."""
    return F.concat(format_micros(ts), F.lit(zone_suffix))
