"""Repairing the live index, retiring old indices, taking back a dump file and hourly series, against plain Python."""

from datetime import datetime, timedelta

import brute
import pytest
from test_live_index import index_rows
from recordfold.plans import consolidation, live_index, migration
from recordfold.sinks.files import latest_version
from recordfold.sources.tables import read_readings, read_table

FOLDERS = pytest.mark.parametrize("where", ["tiny", "odd"])


def hits(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "co2_hits").collect()]


def repairs(docs, dumps):
    """The changes as tuples; ``docs`` holds pairs of id and reading in the order of ids."""
    kept, gains, out = {}, {}, set()
    for doc_id, row in docs:
        key = row["number"], row["JPtime"]
        if key not in kept:
            kept[key] = doc_id, dict(row)
            continue
        out.add((doc_id, "delete", kept[key][0], *[None] * 5))
        for c in live_index.COMPARED:
            if kept[key][1][c] is None and row[c] is not None:
                kept[key][1][c] = gains.setdefault(key, {})[c] = row[c]
    for key, (doc_id, row) in kept.items():
        for c in live_index.COMPARED:
            if row[c] is None and key in dumps and dumps[key][c] is not None:
                gains.setdefault(key, {})[c] = dumps[key][c]
        if key in gains:
            out.add((doc_id, "update", doc_id, *map(gains[key].get, live_index.COMPARED)))
    return out


@FOLDERS
def test_repair_keeps_one_complete_document_per_reading(spark, where, request):
    folder = request.getfixturevalue(where)
    rows = index_rows(spark, folder)
    feed = {doc.doc_id for doc in read_table(spark, folder, "co2_live").collect()}
    docs = sorted((key[1], row) for key, row in rows if key[2] == "co2_live" or key[1] not in feed)
    expected = repairs(docs, brute.consolidate(hits(spark, folder)))
    got = live_index.repair_live_index(spark, folder).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_copies_outlive_a_failed_update(spark, scratch):
    schema = "doc_id string, op_type string, kept_id string, TEMP double, utctime timestamp_ntz, RH double, ip string, PPM double"
    rows = [
        ("a", "update", "a", 1.5, datetime(2023, 1, 1), None, "x", None), ("b", "delete", "a", *[None] * 5),
        ("c", "update", "c", None, None, 2.0, None, None), ("d", "delete", "c", *[None] * 5), ("f", "delete", "e", *[None] * 5),
    ]

    def send(chunk):
        return [{"status": 400, "error": "refused"} if row["doc_id"] in "cf" else {"status": 200} for row in chunk]

    got = live_index.deliver_repair(spark.createDataFrame(rows, schema), send, f"{scratch}/out").collect()
    assert {r.doc_id: r.status for r in got} == {"a": 200, "b": 200, "c": 400, "d": None, "f": 400}
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert {(r.doc_id, r.error) for r in rejected} == {("c", "refused"), ("f", "refused")}


@FOLDERS
def test_retirement_counts_what_would_be_lost(spark, where, request, scratch):
    folder = request.getfixturevalue(where)
    lines = hits(spark, folder)
    arrived = {(r.number.upper(), r.JPtime) for r in read_table(spark, folder, "co2_migrated").collect()}
    arrived |= {(row["number"], row["JPtime"]) for _, row in index_rows(spark, folder)}
    answers = read_table(spark, folder, "backfill_responses").collect()
    arrived |= {(r.number.upper(), r.JPtime) for r in answers if 200 <= r.status < 300}
    keys = {name: set(brute.consolidate([line for line in lines if line[0] == name])) for name in {line[0] for line in lines}}
    expected = set()
    for name, own in keys.items():
        statuses = [brute.classify(line[2])[0] for line in lines if line[0] == name]
        lost = own - arrived
        times = [time for _, time in lost]
        sole = lost - set().union(*[other for n, other in keys.items() if n != name])
        counts = len(statuses), sum(s not in ("blank", "accepted") for s in statuses), len(own), len(lost), len(sole)
        expected.add((name, *counts, min(times, default=None), max(times, default=None)))
    got = live_index.retire_source_indices(spark, folder, f"{scratch}/out")
    assert set(map(tuple, got.collect())) == expected
    missing = read_readings(spark, latest_version(spark, f"{scratch}/out/missing")).collect()
    consolidated = brute.consolidate(lines)
    assert {(r.number, r.JPtime): r.asDict() for r in missing} == {k: v for k, v in consolidated.items() if k not in arrived}


@FOLDERS
def test_taking_back_a_file_equals_never_having_merged_it(spark, where, request, scratch):
    folder = request.getfixturevalue(where)
    lines = hits(spark, folder)
    for name in ("co2_lab.json", max(lines)[0], min(lines)[0], "absent.json"):
        before, after = brute.consolidate(lines), brute.consolidate([line for line in lines if line[0] != name])
        changes = consolidation.retract_dump_file(spark, folder, name, f"{scratch}/{name}").collect()
        assert len(changes) == sum(after.get(key) != row for key, row in before.items())
        for row in map(lambda r: r.asDict(), changes):
            key = row["number"], row["JPtime"]
            if row.pop("op_type") == "delete":
                del before[key]
                assert not any(row[c] is not None for c in brute.VALUES)
            else:
                before[key] = row
        assert before == after
        table = read_readings(spark, latest_version(spark, f"{scratch}/{name}")).collect()
        assert {(r.number, r.JPtime): r.asDict() for r in table} == after


def series(rows, gap=timedelta(hours=6)):
    """Hourly values by a search for each hour's neighbours."""
    out = {}
    for column in ("TEMP", "RH", "PPM"):
        rooms = {}
        for row in rows:
            if row[column] is not None and abs(row[column]) < float("inf"):
                rooms.setdefault(row["number"], []).append((row["JPtime"], row[column]))
        for room, points in rooms.items():
            points.sort()
            for (t0, v0), (t1, v1) in zip([points[0], *points], points):
                hour = t0.replace(minute=0, second=0, microsecond=0)
                while hour <= t1 and t1 - t0 <= gap:
                    if t0 <= hour:
                        value = v1 if hour == t1 else v0 + (v1 - v0) * ((hour - t0) / (t1 - t0))
                        out.setdefault((room, hour), {})[column] = value
                    hour += timedelta(hours=1)
                if t1 == t1.replace(minute=0, second=0, microsecond=0):
                    out.setdefault((room, t1), {})[column] = v1
    return out


def same_series(got, expected):
    got = {(r.number, r.hour): {c: r[c] for c in ("TEMP", "RH", "PPM") if r[c] is not None} for r in got}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9)


@FOLDERS
def test_hourly_series_lies_on_the_lines_between_readings(spark, where, request):
    folder = request.getfixturevalue(where)
    rows = [r.asDict() for r in migration.unified_timeline(spark, folder).collect()]
    same_series(migration.hourly_room_series(spark, folder).collect(), series(rows))
