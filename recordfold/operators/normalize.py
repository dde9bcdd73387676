"""Classify dump lines and turn accepted ones into typed canonical readings.

A line is parsed once into its envelope with every ``_source`` field read as
text. Lines that fail that parse are parsed a second time with ``_source``
kept opaque, only to tell a malformed line from one whose ``_source`` is not
an object; that second parse runs for the failing lines alone.

Reasons, first that applies: ``bad_json`` (not a JSON object), ``no_source``
(``_source`` absent, null or not an object), ``no_time`` (``JPtime`` and
``utctime`` both null or empty), ``no_key`` (``number`` null), ``bad_time``
(a non-empty time in no accepted layout). Blank lines are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions import measures as M
from recordfold.functions import timestamps as TS
from recordfold.schemas import ENVELOPE_SCHEMA, OPAQUE_ENVELOPE_SCHEMA, READING_COLUMNS, TEXT_FIELDS

ARRIVAL = ["file_name", "line_no"]

# Strict JSON: no single-quoted strings (Spark's reader allows them by default).
JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Values that Spark has written anew: numbers with a fraction or exponent, infinite ones, objects and arrays.
REWRITTEN_VALUE = r'^(-?\d+\.\d+(E-?\d+)?|"?-?Infinity"?|[{\[].*)$'


def _json_member(depth: int = 12) -> str:
    """A pattern of one ``"name": value`` with both as groups; values nest at most ``depth`` deep.

    Possessive quantifiers take each value whole, so that consecutive matches are the members of
    one object and never those of an inner one.
    """
    text = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    nested = r"(?!)"
    for _ in range(depth):
        nested = rf'[{{\[](?:[^"{{}}\[\]]++|{text}|{nested})*+[}}\]]'
    return rf'({text})\s*+:\s*+({text}|{nested}|[^\s,{{}}\[\]"]++)'


JSON_MEMBER = _json_member()

BLANK = "blank"
ACCEPTED = "accepted"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def is_one_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, with nothing but white space around it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parsed_once(expr: Column) -> Column:
    """``expr`` evaluated once per row, never copied into later filters.

    Catalyst pushes a filter below the projection that defines its columns and
    substitutes their definitions. For a JSON parse that means one parse per
    reference inside the filter's CASE branches. Guarding the value with
    ``spark_partition_id()``, which is always non-negative but not
    deterministic, keeps the projection in place, so each line is parsed once.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def written_member(text: Column, name: str) -> Column:
    """The value of the last top-level member ``name`` of a JSON object, exactly as ``text`` has it."""
    names, values = (F.regexp_extract_all(text, F.lit(JSON_MEMBER), F.lit(group)) for group in (1, 2))
    own = F.filter(F.arrays_zip(names.alias("name"), values.alias("value")), lambda x: x["name"] == F.lit(f'"{name}"'))
    return F.try_element_at(own, F.lit(-1))["value"]


def exact_text(line: Column, field: str, value: Column) -> Column:
    """The text of ``field`` in ``_source`` as the line has it, where Spark has written its ``value`` anew.

    Spark turns ``1.50`` into ``1.5`` and ``1e400`` into a quoted word, also inside objects and arrays.
    Text that merely looks like such a value stays as it is. The line is searched only for
    values that may have changed.
    """
    written = written_member(written_member(line, "_source"), field)
    written = F.when(written.startswith('"'), value).otherwise(F.coalesce(written, value))
    return F.when(value.rlike(REWRITTEN_VALUE), written).otherwise(value)


def classify_lines(lines: DataFrame, keep=ARRIVAL) -> DataFrame:
    """Parse each dump line and label it.

    Adds ``src`` (the ``_source`` struct of text fields, null unless the line
    has an object ``_source``) and ``status``: ``blank``, ``accepted`` or the
    reject reason. Columns in ``keep`` and ``line`` are carried along.
    """
    env = F.from_json(F.col("line"), ENVELOPE_SCHEMA, JSON_OPTIONS)
    parsed = lines.select(*keep, "line", parsed_once(env).alias("env"))
    corrupt = F.col("env._corrupt_record").isNotNull()
    opaque_bad = F.from_json(F.col("line"), OPAQUE_ENVELOPE_SCHEMA, JSON_OPTIONS)["_corrupt_record"].isNotNull()
    # The reader stops after the first value, but the line must not hold anything else.
    trailing_text = ~is_one_value(F.col("line"))
    src = F.col("env._source")
    jp, utc = src["JPtime"], src["utctime"]
    bad_time = (_present(jp) & TS.wall_clock(jp).isNull()) | (_present(utc) & TS.wall_clock(utc).isNull())
    status = (
        F.when(F.col("line").isNull() | F.col("line").rlike(M.BLANK_PATTERN), F.lit(BLANK))
        .when(F.col("env").isNull() | trailing_text, F.lit("bad_json"))
        .when(corrupt & opaque_bad, F.lit("bad_json"))
        .when(corrupt | src.isNull(), F.lit("no_source"))
        .when(~(_present(jp) | _present(utc)), F.lit("no_time"))
        .when(src["number"].isNull(), F.lit("no_key"))
        .when(bad_time, F.lit("bad_time"))
        .otherwise(F.lit(ACCEPTED))
    )
    for field in ("number", *TEXT_FIELDS):
        src = src.withField(field, exact_text(F.col("line"), field, F.col("env._source")[field]))
    return parsed.select(
        *keep,
        "line",
        F.when(~corrupt, src).alias("src"),
        status.alias("status"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: one row per non-blank line that is not accepted, with its reason."""
    return classified.where(~F.col("status").isin(BLANK, ACCEPTED)).select(
        "file_name", "line_no", F.col("status").alias("reason"), "line"
    )


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined lines per dump file and reason, with the first line number of each."""
    return rejected.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def event_times(src: Column, offsets: str = "ignore"):
    """``(JPtime, utctime)`` of a raw reading as wall-clock ``timestamp_ntz``.

    ``offsets="ignore"`` drops a written offset unconverted, the table's
    historical rule; ``"convert"`` converts ``JPtime`` to Japan time and
    ``utctime`` to UTC. A missing ``JPtime`` is ``utctime`` plus nine hours.
    """
    jp_text, utc_text = src["JPtime"], src["utctime"]
    if offsets == "ignore":
        jp = TS.wall_clock(jp_text)
        utc = TS.wall_clock(utc_text)
    elif offsets == "convert":
        jp = TS.utc_to_jst(TS.instant_utc(jp_text, TS.JST_SECONDS))
        utc = TS.instant_utc(utc_text, 0)
    else:
        raise ValueError(f"offsets must be 'ignore' or 'convert', not {offsets!r}")
    return F.coalesce(jp, TS.utc_to_jst(utc)), utc


def readings_from_source(src: Column, offsets: str = "ignore", zero_is_missing: bool = True) -> list:
    """The eleven canonical columns of a raw reading, in table order."""
    jp, utc = event_times(src, offsets)
    temp = M.coerce_measure(src["TEMP"])
    temperature = M.coerce_measure(src["Temperature"])
    cols = {
        "number": F.upper(src["number"]),
        "JPtime": jp,
        "TEMP": M.fallback_measure(temp, temperature, zero_is_missing),
        "utctime": utc,
        "RH": M.coerce_measure(src["RH"]),
        "PPM": M.coerce_measure(src["PPM"]),
        "Temperature": temperature,
    }
    for c in TEXT_FIELDS:
        cols[c] = src[c]
    return [cols[c].alias(c) for c in READING_COLUMNS]


def normalize_readings(
    lines: DataFrame,
    missing_utc: str = "null",
    offsets: str = "ignore",
    zero_is_missing: bool = True,
    carry_block: int = 1 << 20,
    on_error: str = "quarantine",
) -> DataFrame:
    """One typed canonical reading per accepted dump line, without merging.

    ``missing_utc`` decides ``utctime`` for a reading without one: ``"null"``
    leaves it null, ``"derive"`` takes ``JPtime`` minus nine hours, and
    ``"carry"`` inherits the last ``utctime`` seen in arrival order across
    rooms and files (the legacy behaviour; see ``carry_forward``).

    ``on_error="quarantine"`` leaves rejected lines to ``rejected_lines``;
    ``"fail"`` makes the job fail at the first rejected line, naming it.
    """
    classified = lines if "status" in lines.columns else classify_lines(lines)
    if on_error == "fail":
        bad = ~F.col("status").isin(BLANK, ACCEPTED)
        message = F.concat_ws(" ", F.lit("rejected line"), F.col("file_name"), F.col("line_no").cast("string"), F.col("status"))
        classified = classified.withColumn("status", F.when(bad, F.raise_error(message)).otherwise(F.col("status")))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    out = classified.where(F.col("status") == ACCEPTED).select(
        *ARRIVAL, *readings_from_source(F.col("src"), offsets, zero_is_missing)
    )
    if missing_utc == "null":
        return out
    if missing_utc == "derive":
        return out.withColumn("utctime", F.coalesce("utctime", TS.jst_to_utc(F.col("JPtime"))))
    if missing_utc == "carry":
        from recordfold.operators.carry import carry_forward

        return carry_forward(out, "utctime", block=carry_block).select(*ARRIVAL, *READING_COLUMNS)
    raise ValueError(f"missing_utc must be 'null', 'derive' or 'carry', not {missing_utc!r}")


def measure_audit_columns(src: Column, field: str) -> dict:
    """Flags describing one raw measure before coercion."""
    text = src[field]
    value = M.coerce_measure(text)
    present = text.isNotNull()
    empty = present & text.rlike(M.BLANK_PATTERN)
    nan = present & text.rlike(M.NAN_PATTERN)
    ok = value.isNotNull()
    return {
        "present": present,
        "empty": empty,
        "nan": nan,
        "zero": ok & (value == 0.0),
        "bad": present & ~empty & ~nan & ~ok,
        "ok": ok,
    }

