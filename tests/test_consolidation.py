from datetime import datetime

import brute
import duckdb
from conftest import lines_frame
from pyspark.sql import functions as F

from recordfold.operators.merge import merge_readings
from recordfold.operators.normalize import classify_lines, normalize_readings, rejected_lines
from recordfold.plans import consolidation as C
from recordfold.schemas import READING_COLUMNS

# Two small dump files; names, rooms and values are made up for the test.
A_CO2 = [
    '{"_source":{"number":"r1","JPtime":"2023-03-27T18:56:00.078045","utctime":"2023-03-27T09:56:00.078045","TEMP":"21.5","PPM":"","ip":""}}',
    '{"_source":{"number":"R1","utctime":"2023-03-27T09:56:00.078045Z","TEMP":30,"RH":40,"PPM":"612","ip":"192.0.2.1"}}',
    '{"_source":{"number":"r2","utctime":"2022-12-31T15:00:00","TEMP":0,"Temperature":"19.5"}}',
    '{"_source":{"number":"r3","utctime":"2022-12-31T14:59:59.999","TEMP":0,"RH":"nan","PPM":"n/a"}}',
    '{"_source":{"number":"r4","JPtime":"","TEMP":20}}',
    '{"_source":{"utctime":"2023-01-01T00:00:00","TEMP":20}}',
]
B_CO2 = [
    '{"_source":{"number":"r5","JPtime":"2023-05-02T09:00:00","PPM":0}}',
    '{"_source":{"number":"r6","utctime":"2023-05-02T09:00:00+09:00","Temperature":0}}',
    '{"_source":{"number":"","utctime":"2023-05-03T00:00:00","ms":12}}',
]

# Lines that must be rejected, one per reason, plus blank lines that are skipped.
ODD_LINES = [
    ("z.json", 1, ""),
    ("z.json", 2, "   "),
    ("z.json", 3, '{"_source":{"number":"a"'),
    ("z.json", 4, "[1,2]"),
    ("z.json", 5, '{"_index":"x"}'),
    ("z.json", 6, '{"_source":"text"}'),
    ("z.json", 7, '{"_source":null}'),
    ("z.json", 8, '{"_source":{"number":"a","JPtime":""}}'),
    ("z.json", 9, '{"_source":{"number":null,"JPtime":"2023-01-01T00:00:00"}}'),
    ("z.json", 10, '{"_source":{"number":"a","JPtime":"2023-01-01 00:00:00"}}'),
    ("z.json", 11, '{"_source":{"number":"a","JPtime":"2023-01-01T00:00:00","utctime":"N/A"}}'),
    ("z.json", 12, '{"_source":{"number":"a","JPtime":"2023-01-01T00:00:00"}}'),
    ("z.json", 13, '{"_source":{"number":"a","JPtime":"2023-01-01T00:00:00"}} trailing'),
    ("z.json", 14, "{'_source':{'number':'a','JPtime':'2023-01-01T00:00:00'}}"),
    ("z.json", 15, '{"_source":"{\\"number\\":\\"a\\",\\"JPtime\\":\\"2023-01-01T00:00:00\\"}"}'),
]


def fixture_lines(spark):
    rows = [("a_co2.json", i + 1, l) for i, l in enumerate(A_CO2)] + [
        ("b_co2.json", i + 1, l) for i, l in enumerate(B_CO2)
    ]
    return lines_frame(spark, rows)


def test_fixture_dump_gives_expected_table(spark):
    got = {(r.number, r.JPtime): r for r in merge_readings(normalize_readings(fixture_lines(spark))).collect()}
    assert set(got) == {
        ("R1", datetime(2023, 3, 27, 18, 56, 0, 78045)),
        ("R2", datetime(2023, 1, 1)),
        ("R3", datetime(2022, 12, 31, 23, 59, 59, 999000)),
        ("R5", datetime(2023, 5, 2, 9)),
        ("R6", datetime(2023, 5, 2, 18)),
        ("", datetime(2023, 5, 3, 9)),
    }
    r1 = got[("R1", datetime(2023, 3, 27, 18, 56, 0, 78045))]
    assert (r1.TEMP, r1.RH, r1.PPM, r1.ip, r1.utctime) == (21.5, 40.0, 612.0, "", datetime(2023, 3, 27, 9, 56, 0, 78045))
    r2 = got[("R2", datetime(2023, 1, 1))]
    assert (r2.TEMP, r2.Temperature) == (19.5, 19.5)
    r3 = got[("R3", datetime(2022, 12, 31, 23, 59, 59, 999000))]
    assert (r3.TEMP, r3.RH, r3.PPM) == (None, None, None)
    r5 = got[("R5", datetime(2023, 5, 2, 9))]
    assert (r5.PPM, r5.utctime) == (0.0, None)
    r6 = got[("R6", datetime(2023, 5, 2, 18))]
    assert (r6.TEMP, r6.Temperature, r6.utctime) == (0.0, 0.0, datetime(2023, 5, 2, 9))
    assert got[("", datetime(2023, 5, 3, 9))].ms == "12"


def test_carry_gives_legacy_utc(spark):
    rows = merge_readings(normalize_readings(fixture_lines(spark), missing_utc="carry")).collect()
    r5 = [r for r in rows if r.number == "R5"][0]
    assert r5.utctime == datetime(2022, 12, 31, 14, 59, 59, 999000)


def test_reject_reasons_and_law(spark):
    lines = lines_frame(spark, ODD_LINES)
    classified = classify_lines(lines)
    reasons = {r.line_no: r.reason for r in rejected_lines(classified).collect()}
    assert reasons == {
        3: "bad_json",
        4: "bad_json",
        5: "no_source",
        6: "no_source",
        7: "no_source",
        8: "no_time",
        9: "no_key",
        10: "bad_time",
        11: "bad_time",
        13: "bad_json",
        14: "bad_json",
        15: "no_source",
    }
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    assert counts == {"blank": 2, "accepted": 1, **{k: v for k, v in _tally(reasons).items()}}


def _tally(reasons):
    out = {}
    for v in reasons.values():
        out[v] = out.get(v, 0) + 1
    return out


def _same(a, b):
    return (a is None and b is None) or a == b


def _check_against_oracle(spark, folder, **opts):
    rows = duckdb.sql(f"select file_name, line_no, line from '{folder}/co2_hits.parquet'").fetchall()
    expected = brute.consolidate(rows, **opts)
    got = {(r.number, r.JPtime): r.asDict() for r in C.consolidated_readings(spark, folder, **opts).collect()}
    assert set(got) == set(expected)
    bad = [k for k in expected if any(not _same(got[k][c], expected[k][c]) for c in brute.FIELDS)]
    assert bad == []
    rejected = {(r.file_name, r.line_no): r.reason for r in C.rejected_readings(spark, folder).collect()}
    exp_rejected = {}
    for fn, ln, line in rows:
        status, _ = brute.classify(line)
        if status not in ("blank", "accepted"):
            exp_rejected[(fn, ln)] = status
    assert rejected == exp_rejected


def test_consolidation_matches_oracle(spark, small):
    _check_against_oracle(spark, small)


def test_consolidation_options_match_oracle(spark, tiny):
    for opts in ({"missing_utc": "carry"}, {"missing_utc": "derive"}, {"offsets": "convert"}, {"zero_is_missing": False}):
        _check_against_oracle(spark, tiny, **opts)


def test_odd_tables(spark, odd):
    _check_against_oracle(spark, odd)


def test_merge_laws(spark, tiny):
    lines = C.co2_lines(spark, tiny)
    once = merge_readings(normalize_readings(lines))
    keys = once.groupBy("number", "JPtime").count().where(F.col("count") > 1).count()
    assert keys == 0
    reshuffled = merge_readings(normalize_readings(lines.repartition(7).sortWithinPartitions(F.rand(3))))
    assert sorted(once.collect()) == sorted(reshuffled.collect())
    assert once.columns == READING_COLUMNS


def test_selected_files(spark, tiny):
    empty = C.selected_files_readings(spark, tiny, files=[])
    assert empty.count() == 0
    only = C.selected_files_readings(spark, tiny, files=["2022_co2.json", "no_such.json"])
    rows = duckdb.sql(f"select file_name, line_no, line from '{tiny}/co2_hits.parquet' where file_name = '2022_co2.json'").fetchall()
    assert only.count() == len(brute.consolidate(rows))


def test_on_error_fail_raises(spark):
    import pytest

    lines = lines_frame(spark, ODD_LINES)
    with pytest.raises(Exception, match="rejected line z.json [0-9]+ (bad_json|no_source|no_time|no_key|bad_time)"):
        normalize_readings(lines, on_error="fail").collect()
    good = lines_frame(spark, [r for r in ODD_LINES if r[1] in (1, 2, 12)])
    assert normalize_readings(good, on_error="fail").count() == 1


def test_union_dumps_aligns_columns(spark):
    from recordfold.sources.dumps import union_dumps

    a = spark.createDataFrame([("a.json", 1, "x")], "file_name string, line_no bigint, line string")
    b = spark.createDataFrame([("b.json", "y")], "file_name string, line string")
    got = sorted(tuple(r) for r in union_dumps(a, b).collect())
    assert got == [("a.json", 1, "x"), ("b.json", None, "y")]
