"""Exact JSON text of a top-level member, and canonical forms for comparison.

Spark's JSON expressions re-serialise the values they return as text: key
order survives, but ``1.50`` becomes ``1.5`` and a 21-digit decimal loses
digits. Copy jobs must hand on a document's text byte for byte, so the span of
a member is located with Python's own JSON scanner inside an Arrow-batched
pandas UDF. The helper only finds offsets; the copy, grouping and counting all
run as Spark operators.
"""

import json
import re
import sys
from json.decoder import scanstring

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = re.compile(r"[ \t\n\r]*")


def member_text(line, key: str, decoder=None):
    """Exact text of the value of top-level ``key`` in a JSON object line.

    Returns None when ``line`` is not exactly one JSON object (trailing text
    included), or when the key is absent. With a repeated key the last one
    wins, as in a JSON decoder.
    """
    if line is None:
        return None
    decoder = decoder or json.JSONDecoder()
    try:
        pos = _WS.match(line, 0).end()
        if line[pos : pos + 1] != "{":
            return None
        pos = _WS.match(line, pos + 1).end()
        found = None
        if line[pos : pos + 1] == "}":
            pos += 1
        else:
            while True:
                if line[pos : pos + 1] != '"':
                    return None
                name, pos = scanstring(line, pos + 1)
                pos = _WS.match(line, pos).end()
                if line[pos : pos + 1] != ":":
                    return None
                pos = _WS.match(line, pos + 1).end()
                _, end = decoder.raw_decode(line, pos)
                if name == key:
                    found = line[pos:end]
                pos = _WS.match(line, end).end()
                sep = line[pos : pos + 1]
                if sep == ",":
                    pos = _WS.match(line, pos + 1).end()
                    continue
                if sep == "}":
                    pos += 1
                    break
                return None
        if _WS.match(line, pos).end() != len(line):
            return None
        return found
    except (ValueError, IndexError):
        return None


def member_text_column(line, key: str) -> Column:
    """Column of the exact text of top-level member ``key`` (see ``member_text``)."""

    @F.pandas_udf("string")
    def _member(lines: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder()
        return lines.map(lambda s: member_text(s, key, decoder))

    return _member(F.col(line) if isinstance(line, str) else line)


# A text or a number in a JSON document; possessive quantifiers take long texts without recursion.
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?'
# Digits with an exponent, or more of them than a decimal holds.
_INEXACT = r"\d[eE][+-]?\d|[\d.]{38}"


def _number_parts(token: Column) -> Column:
    """A number's digits without leading zeros, and the power of ten of the last one (null beyond 30 digits)."""
    power = F.when(token.rlike("[eE]"), F.regexp_extract(token, "[eE](.+)", 1).try_cast("decimal(30,0)")).otherwise(F.lit(0))
    return F.struct(
        token.alias("token"),
        F.regexp_replace(token, r"^-?[0.]*|\.|[eE].*$", "").alias("digits"),
        (power - F.length(F.regexp_extract(token, r"\.(\d+)", 1))).alias("power"),
    )


def _without_end_zeros(number: Column) -> Column:
    kept = F.regexp_replace(number["digits"], "0+$", "")
    power = number["power"] + F.length(number["digits"]) - F.length(kept)
    return F.struct(number["token"].alias("token"), kept.alias("digits"), power.alias("power"))


def _plain_number(number: Column) -> Column:
    token, digits, power = (number[c] for c in ("token", "digits", "power"))
    sign = F.when(token.startswith("-"), "-").otherwise("")
    # Only powers from -38 to 38 are written out.
    places = F.greatest(F.least(power, F.lit(38)), F.lit(-38)).cast("int")
    padded = F.lpad(digits, F.greatest(F.length(digits), 1 - places), F.lit("0"))
    point = F.length(padded) + places
    too_long = (F.length(digits) + F.greatest(power, F.lit(0)) > 38) | (power < -38)
    return (
        F.when(token.startswith('"'), token)
        .when(digits == "", "0")
        .when(power.isNull(), F.concat(F.lit('{"number":"'), F.lower(token), F.lit('"}')))
        .when(too_long, F.concat(F.lit('{"digits":"'), sign, digits, F.lit('","exponent":"'), power.cast("string"), F.lit('"}')))
        .when(power >= 0, F.concat(sign, digits, F.repeat(F.lit("0"), places)))
        .otherwise(F.concat(sign, F.substr(padded, F.lit(1), point), F.lit("."), F.substr(padded, point + 1)))
    )


def plain_numbers(text: Column) -> Column:
    """The JSON text with equal numbers written equally, without exponents.

    Numbers beyond 38 digits, which no decimal can hold, become a text of their own: an object
    with the digits and the exponent.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    for step in (_number_parts, _without_end_zeros, _plain_number):
        tokens = F.transform(tokens, step)
    between = F.split(text, _TOKEN, -1)
    return F.array_join(F.zip_with(between, tokens, lambda other, token: F.concat(other, F.coalesce(token, F.lit("")))), "")


def canonical_json(text) -> Column:
    """Canonical text of a JSON document for equality tests.

    Object keys are sorted, array order is kept, strings are compared exactly
    and numbers by exact decimal value (``1`` equals ``1.0`` and ``10e-1``), and
    a null member stays distinct from a missing one. Invalid JSON gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    valid = F.try_parse_json(text)
    inexact = valid.isNotNull() & text.rlike(_INEXACT)
    rewritten = F.try_parse_json(plain_numbers(F.when(inexact, text)))
    return F.to_json(F.when(inexact, rewritten).otherwise(valid))
