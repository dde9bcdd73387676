"""Coercion of loosely typed measure values to doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text accepted as a measure: optional surrounding white space and sign,
# then a decimal with optional exponent, or inf / infinity, in any case.
# Everything else (NaN, n/a, booleans, nested values, 1.5d, 0x1p3) is missing.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\z"

# Text that counts as NaN before coercion.
NAN_PATTERN = r"(?i)^\s*nan\s*\z"

# Empty text, or white space of any script.
BLANK_PATTERN = r"(?U)^\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_measure(text) -> Column:
    """JSON text of a measure to a double; null, empty, NaN and junk become null."""
    text = _col(text)
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def fallback_measure(primary, secondary, zero_is_missing: bool = True) -> Column:
    """``primary`` unless it is null (or zero, by default); otherwise ``secondary``."""
    primary, secondary = _col(primary), _col(secondary)
    missing = primary.isNull()
    if zero_is_missing:
        missing = missing | (primary == F.lit(0.0))
    return F.when(missing, secondary).otherwise(primary)


def finite(c) -> Column:
    """The value when it is a finite double, else null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
