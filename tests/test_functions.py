from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordfold.functions import measures as M
from recordfold.functions import timestamps as TS
from recordfold.functions.json_text import canonical_json, member_text
from recordfold.operators.normalize import classify_lines

# Every accepted date form, fraction and offset: what is written, and what it stands for.
DATES = {"1999-12-31T18:45:09": datetime(1999, 12, 31, 18, 45, 9), "2024-2-29t7:3:0": datetime(2024, 2, 29, 7, 3)}
FRACTIONS = {"": 0, ".7": 700_000, ".040": 40_000, ".000009": 9}
OFFSETS = {"": None, "Z": 0, "+05:45": 345, "-1130": -690}

# One damaged spelling for each part of a time.
INVALID_TIMES = [
    "", "soon", "1999-12-31", "18:45:09", "99-12-31T18:45:09", "1999/12/31T18:45:09", "1999-12-31_18:45:09",
    "1999-13-01T18:45:09", "2023-2-29T7:3:0", "1999-12-31T25:45:09", "1999-12-31T18:45", "1999-12-31T18:45:60",
    "1999-12-31T18:45:09.", "1999-12-31T18:45:09.0000001", "1999-12-31T18:45:09+5", "1999-12-31T18:45:09+05:75",
    "1999-12-31T18:45:09Z ", "\n1999-12-31T18:45:09",
]


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("default", [0, TS.JST_SECONDS])
def test_valid_times_give_true_instants(spark, default):
    expected = {
        date + fraction + offset: wall + timedelta(microseconds=micros, seconds=-(default if minutes is None else 60 * minutes))
        for (date, wall), (fraction, micros), (offset, minutes) in product(DATES.items(), FRACTIONS.items(), OFFSETS.items())
    }
    got = _eval(spark, list(expected), lambda c: TS.instant_utc(c, default))
    assert dict(zip(expected, got, strict=True)) == expected


def test_invalid_times_are_rejected(spark):
    got = _eval(spark, INVALID_TIMES, TS.wall_clock)
    assert got == [None] * len(INVALID_TIMES)


def test_wall_clock_drops_offset_unconverted(spark):
    got = _eval(spark, ["2023-05-02T09:00:00+09:00", "2023-05-02T09:00:00Z"], TS.wall_clock)
    assert got == [datetime(2023, 5, 2, 9), datetime(2023, 5, 2, 9)]


def test_session_time_zone_changes_nothing(spark):
    times = ["".join(parts) for parts in product(DATES, FRACTIONS, OFFSETS)]
    before = _eval(spark, times, lambda c: TS.instant_utc(c, 0))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _eval(spark, times, lambda c: TS.instant_utc(c, 0))
        formatted = _eval(spark, ["2023-03-12T02:30:00"], lambda c: TS.format_micros(TS.wall_clock(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert formatted == ["2023-03-12T02:30:00.000000"]


def test_format_micros_pads_six_digits(spark):
    got = _eval(
        spark,
        ["2022-12-31T23:59:59.999", "2022-12-31T23:59:59", "2022-12-31T23:59:59.000001"],
        lambda c: TS.format_micros(TS.wall_clock(c)),
    )
    assert got == ["2022-12-31T23:59:59.999000", "2022-12-31T23:59:59.000000", "2022-12-31T23:59:59.000001"]


@pytest.mark.parametrize(
    "text,expected",
    [
        (None, None),
        ("", None),
        ("nan", None),
        ("NaN", None),
        ("n/a", None),
        ("1.5d", None),
        ("0x1p3", None),
        ("true", None),
        ('{"v":1}', None),
        ("0", 0.0),
        (" 1.5 ", 1.5),
        (".5", 0.5),
        ("1e3", 1000.0),
        ("-2.", -2.0),
        ("inf", float("inf")),
        ("-Infinity", float("-inf")),
    ],
)
def test_coerce_measure(spark, text, expected):
    assert _eval(spark, [text], M.coerce_measure)[0] == expected


def test_fallback_measure(spark):
    df = spark.createDataFrame(
        [(0.0, 19.5), (0.0, None), (None, 3.0), (21.0, 5.0), (-0.0, 7.0)], "t double, u double"
    )
    got = [r[0] for r in df.select(M.fallback_measure("t", "u")).collect()]
    assert got == [19.5, None, 3.0, 21.0, 7.0]
    kept = [r[0] for r in df.select(M.fallback_measure("t", "u", zero_is_missing=False)).collect()]
    assert kept == [0.0, 0.0, 3.0, 21.0, -0.0]


def test_member_text_is_exact():
    line = '{"_index":"leaf","_source":{"b": 1.50, "a":12345678901234567890123.4560, "s":"\\u6771"},"x":1}'
    assert member_text(line, "_source") == '{"b": 1.50, "a":12345678901234567890123.4560, "s":"\\u6771"}'
    assert member_text(line, "missing") is None
    assert member_text('{"_source":{"a":1}} trailing', "_source") is None
    assert member_text('{"_source":{"a":1}', "_source") is None
    assert member_text("[1,2]", "_source") is None
    assert member_text('  {"_source" : "text" }  ', "_source") == '"text"'


@pytest.mark.parametrize(
    ("one", "other", "equal"),
    [
        ("1e2", "100", True),
        ("1.50", "15E-1", True),
        ("-0.0", "0", True),
        ("0.001", "1e-3", True),
        ("-12.5e1", "-125", True),
        ("1" + "0" * 39 + "1", "1" + "0" * 39 + "2", False),
        ("1" + "0" * 40, "1e40", True),
        ("0.5e" + "9" * 31, "5e" + "9" * 31, False),
        ("12345678901234567890.123456789", "12345678901234567890.123456780", False),
        ('"1e2"', "100", False),
        ('"1e2"', '"100"', False),
        ('"a\\"1e2"', '"a\\"1E2"', False),
    ],
)
def test_documents_are_equal_by_exact_numbers(spark, one, other, equal):
    docs = spark.createDataFrame([(f'{{"b":1,"a":[{one}]}}', f'{{"a": [{other}], "b": 1.0}}')], "one string, other string")
    row = docs.select(canonical_json("one").alias("one"), canonical_json("other").alias("other")).first()
    assert row["one"] is not None and (row["one"] == row["other"]) == equal


def test_number_text_is_kept_as_written(spark):
    fields = [
        ('"number":1.50,"ms":1e2,"ip":"1.5","data":12345678901234567.123456', ("1.50", "1e2", "1.5", "12345678901234567.123456")),
        ('"number": 101,"ms":-0.250,"x":{"ms":7.0},"data":"say \\"ms\\":-0.25"', ("101", "-0.250", None, 'say "ms":-0.25')),
        ('"number":12345678901234567890123,"ms":null,"ip":true', ("12345678901234567890123", None, "true", None)),
    ]
    lines = [("a.json", n, f'{{"_source":{{"JPtime":"2023-01-02T03:04:05",{f}}}}}') for n, (f, _) in enumerate(fields)]
    found = classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).orderBy("line_no")
    found = found.select("src.number", "src.ms", "src.ip", "src.data").collect()
    assert [tuple(row) for row in found] == [expected for _, expected in fields]
