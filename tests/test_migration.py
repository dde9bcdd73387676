"""Backfill, load shaping, reconciliation and the unified timeline."""

import json
from datetime import datetime, timedelta

import brute
import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordfold.operators import backfill as B
from recordfold.plans import migration as M
from recordfold.schemas import READING_COLUMNS, READING_SCHEMA
from recordfold.sinks.bulk import bulk_actions
from test_reports import assert_same, frame

T = datetime


def readings(spark, rows):
    """Canonical rows from dicts built by a test (missing columns are null)."""
    full = [tuple(r.get(c) for c in READING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, READING_SCHEMA)


def test_gap_boundaries(spark):
    migrated = readings(spark, [dict(number="A", JPtime=T(2023, 5, 16, 9), utctime=T(2023, 5, 16))])
    live = spark.createDataFrame([(T(2023, 5, 10),), (T(2023, 7, 3),), (T(2023, 7, 4),)], "utc timestamp_ntz")
    cands = [T(2023, 5, 15), T(2023, 5, 16), T(2023, 5, 16, 0, 0, 0, 1), T(2023, 6, 15), T(2023, 7, 3), None]
    candidates = readings(spark, [dict(number=f"C{i}", JPtime=T(2024, 1, 1, i), utctime=u) for i, u in enumerate(cands)])
    lo = B.high_watermark(migrated)
    hi = B.earliest_since(live, "utc", B.LIVE_FLOOR)
    got = sorted(r.utctime for r in B.gap_backfill(candidates, lo, hi).collect())
    assert got == [T(2023, 5, 16, 0, 0, 0, 1), T(2023, 6, 15)]
    summary = B.gap_summary(spark, lo, hi, B.gap_backfill(candidates, lo, hi)).collect()[0]
    assert (summary.lo, summary.hi, summary.n_gap) == (T(2023, 5, 16), T(2023, 7, 3), 2)
    empty = readings(spark, [])
    none = B.gap_summary(spark, B.high_watermark(empty), hi, B.gap_backfill(candidates, B.high_watermark(empty), hi))
    assert tuple(none.collect()[0]) == (None, T(2023, 7, 3), 0)
    no_live = B.earliest_since(live.where(F.col("utc") < T(2023, 6, 1)), "utc", B.LIVE_FLOOR)
    assert B.gap_backfill(candidates, lo, no_live).count() == 0


def test_bulk_action_body(spark):
    row = readings(
        spark,
        [dict(number="R3", JPtime=T(2022, 12, 31, 23, 59, 59, 999000), utctime=T(2022, 12, 31, 14, 59, 59, 999000),
              TEMP=float("nan"), RH=0.0, ip="", index_name="old")],
    )
    action = bulk_actions(row).collect()[0]
    assert (action.op_type, action.target_index) == ("create", "co2_modbus")
    assert action.source == (
        '{"number":"R3","JPtime":"2022-12-31T23:59:59.999000+09:00",'
        '"utctime":"2022-12-31T14:59:59.999000+00:00","RH":0.0,"ip":"","index_name":"co2_modbus"}'
    )


def test_route_by_year_uses_japan_year(spark):
    from recordfold.sinks.bulk import route_by_year

    rows = readings(spark, [dict(number="A", JPtime=T(2023, 1, 1), utctime=T(2022, 12, 31, 15)),
                            dict(number="B", JPtime=T(2022, 12, 31, 23))])
    got = {r.number: (r.target_index, json.loads(r.source)["index_name"]) for r in bulk_actions(rows, route_by_year(F.col("JPtime"))).collect()}
    assert got == {"A": ("2023_co2", "2023_co2"), "B": ("2022_co2", "2022_co2")}


def test_load_readings_round_trip(spark, small):
    actions = M.load_readings(spark, small)
    table = duckdb.sql(f"select * from '{small}/co2_migrated.parquet'").df()
    got = {(r.number, r.JPtime): json.loads(r.source) for r in actions.collect()}
    assert len(got) == len(table)
    for rec in table.head(500).to_dict("records"):
        doc = got[(rec["number"], rec["JPtime"].to_pydatetime())]
        assert doc["index_name"] == "co2_modbus"
        assert doc["JPtime"] == rec["JPtime"].strftime("%Y-%m-%dT%H:%M:%S.%f") + "+09:00"
        for c in ("TEMP", "RH", "PPM", "Temperature"):
            v = rec[c]
            assert (c in doc) == (v is not None and v == v), c
            if c in doc:
                assert doc[c] == v
        assert list(doc) == [c for c in READING_COLUMNS if c in doc]


@pytest.fixture(scope="module")
def merged_small(small):
    rows = duckdb.sql(f"select file_name, line_no, line from '{small}/co2_hits.parquet'").fetchall()
    return brute.consolidate(rows), rows


def test_backfill_gap_matches_oracle(spark, small, merged_small):
    _, rows = merged_small
    recent = [(f, n, line) for f, n, line in rows]
    cands = {}
    for f, n, r in brute.normalized(recent):
        if r["utctime"] is None or r["utctime"] < T(2023, 5, 1):
            continue
        key = (r["number"], r["JPtime"])
        if key not in cands:
            cands[key] = dict(r)
        else:
            for c in brute.VALUES:
                if cands[key][c] is None:
                    cands[key][c] = r[c]
    lo = duckdb.sql(f"select max(utctime) from '{small}/co2_migrated.parquet'").fetchall()[0][0]
    live = duckdb.sql(f"select utctime from '{small}/co2_live.parquet'").fetchall()
    his = []
    for (u,) in live:
        p = brute.parse_time(u)
        if p:
            inst = p[0] - timedelta(seconds=p[1] or 0)
            if inst >= T(2023, 6, 1):
                his.append(inst)
    hi = min(his)
    exp = [r for r in cands.values() if lo < r["utctime"] < hi]
    got = frame(M.backfill_gap(spark, small))
    assert len(got) == len(exp)
    assert_same(got, pd.DataFrame(exp), ["number", "JPtime"])
    s = M.gap_summary(spark, small).collect()[0]
    assert (s.lo, s.hi, s.n_gap) == (lo, hi, len(exp))


def test_reconcile_missing_and_incremental(spark, small, merged_small):
    merged, _ = merged_small
    table = duckdb.sql(f"select * from '{small}/co2_migrated.parquet'").df()
    table = table.astype(object).where(table.notna(), None)
    tab = {(r["number"], r["JPtime"].to_pydatetime()): r for r in table.to_dict("records")}
    for r in tab.values():
        for c in ("JPtime", "utctime"):
            if r[c] is not None:
                r[c] = r[c].to_pydatetime()
    last_jp = max(k[1] for k in tab)
    mark = max(r["utctime"] for r in tab.values() if r["utctime"] is not None)
    left = {k: v for k, v in merged.items() if k[1] <= last_jp}
    exp = {}
    for k in set(left) | set(tab):
        if k not in tab:
            exp[k] = ("dumps_only", [])
        elif k not in left:
            exp[k] = ("table_only", [])
        else:
            diff = [c for c in brute.VALUES if not ((left[k][c] is None and tab[k][c] is None) or left[k][c] == tab[k][c])]
            exp[k] = ("different", diff) if diff else ("equal", [])
    got = {(r.number, r.JPtime): (r.status, list(r.diff_columns)) for r in M.migration_reconcile(spark, small).collect()}
    assert got == exp
    missing = {(r.number, r.JPtime) for r in M.missing_from_migration(spark, small).collect()}
    assert missing == {k for k, v in merged.items() if v["utctime"] is not None and v["utctime"] <= mark and k not in tab}
    inc = {(r.number, r.JPtime): r.asDict() for r in M.merge_incremental_dumps(spark, small).collect()}
    assert set(inc) == set(merged) | set(tab)
    for k, row in inc.items():
        for c in brute.VALUES:
            want = tab[k][c] if k in tab and tab[k][c] is not None else (merged[k][c] if k in merged else None)
            assert row[c] == want or (row[c] is None and want is None), (k, c)


def test_unified_timeline_precedence(spark, small):
    got = M.unified_timeline(spark, small)
    assert got.groupBy("number", "JPtime").count().where(F.col("count") > 1).count() == 0
    migrated = M.migrated(spark, small)
    joined = got.join(migrated.select("number", "JPtime", F.col("TEMP").alias("m_temp")), ["number", "JPtime"])
    assert joined.where(F.col("source_name") != "migrated").count() == 0
    assert joined.where(F.col("m_temp").isNotNull() & ~F.col("TEMP").eqNullSafe(F.col("m_temp"))).count() == 0
    counts = {r.source_name: r["count"] for r in got.groupBy("source_name").count().collect()}
    assert counts["migrated"] == migrated.count()
    assert counts.get("gap", 0) + counts.get("live", 0) > 0
