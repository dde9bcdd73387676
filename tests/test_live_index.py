"""Jobs on the whole live index, deliveries, field inventories and dump folders, against plain Python."""

import json
import math
import os
from collections import Counter

import brute
import pytest
from conftest import lines_frame
from test_streaming import _split_by_file

from recordfold.operators.fields import field_inventory
from recordfold.operators.normalize import normalize_readings
from recordfold.plans import files, live_index, migration, pipelines
from recordfold.plans import streams as PS
from recordfold.sources.tables import read_table
from recordfold.streaming import jobs as S


def index_rows(spark, folder):
    """The documents of the live index as readings, by plain rules."""
    out = []
    for part in ("co2_live", "co2_live_history"):
        for doc in read_table(spark, folder, part).collect():
            source = {k: v for k, v in doc.asDict().items() if v is not None and not (isinstance(v, float) and math.isnan(v))}
            line = json.dumps({"_source": source})
            status, source = brute.classify(line)
            if status == "accepted":
                out.append(((doc.index_name, doc.doc_id, part), brute.normalize(source)))
    return sorted(out, key=lambda x: x[0])


def test_text_fields_are_written_as_in_the_line(spark):
    lines = [
        '{"_source":{"number":"1.5","data":{"number":1.50},"utctime":"2022-01-01T00:00:00"}}',
        '{"a":{"_source":{"number":9.90}},"_source":{"data":{"x": 1.50,"y":["}",2.0]},"number":1.50,"ip":"1.50","ms":1e400,'
        '"index_name":"{\\"a\\": 1.50}","utctime":"2022-01-01T00:00:00"}}',
        '{"_source":{"ms":[1.10],"number":1.0e1,"number":2.50,"data":"' + '\\u3042\\"x ' * 5000 + '","JPtime":"2022-01-01T00:00:00"}}',
    ]
    rows = normalize_readings(lines_frame(spark, [("f", i, line) for i, line in enumerate(lines)])).orderBy("line_no").collect()
    assert [(r.number, r.ip, r.data and r.data[:26], r.ms, r.index_name) for r in rows] == [
        ("1.5", None, '{"number":1.50}', None, None),
        ("1.50", "1.50", '{"x": 1.50,"y":["}",2.0]}', "1e400", '{"a": 1.50}'),
        ("2.50", None, ('あ"x ' * 9)[:26], "[1.10]", None),
    ]


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_interrupted_load_is_resumed(spark, where, request):
    folder = request.getfixturevalue(where)
    there = {(row["number"], row["JPtime"]) for _, row in index_rows(spark, folder)}
    expected = [r for r in read_table(spark, folder, "co2_migrated").collect() if (r.number.upper(), r.JPtime) not in there]
    got = live_index.missing_from_live_index(spark, folder).collect()
    assert sorted(map(str, got)) == sorted(map(str, expected)) and got


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_overlap_names_the_columns_that_differ(spark, where, request):
    folder = request.getfixturevalue(where)
    dumps = brute.consolidate([tuple(r) for r in read_table(spark, folder, "co2_hits").collect()])
    expected = {}
    for _, row in index_rows(spark, folder):
        key = (row["number"], row["JPtime"])
        if key in dumps and row["utctime"] and row["utctime"] < live_index.LIVE_FLOOR:
            n, columns = expected.get(key, (0, set()))
            expected[key] = n + 1, columns | {c for c in live_index.COMPARED if row[c] != dumps[key][c]}
    got = live_index.live_vs_dumps_overlap(spark, folder).collect()
    assert {(r.number, r.JPtime): (r.n_docs, r.diff_columns) for r in got} == {
        key: (n, [c for c in live_index.COMPARED if c in columns]) for key, (n, columns) in expected.items()
    }


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_live_index_moves_on_through_its_dumps(spark, where, request):
    expected = {}
    for _, row in index_rows(spark, folder := request.getfixturevalue(where)):
        own = expected.setdefault((row["number"], row["JPtime"]), row)
        own.update({c: row[c] for c in brute.VALUES if own[c] is None})
    got = [r.asDict() for r in live_index.remigrate_live_index(spark, folder).collect()]
    assert {(r["number"], r["JPtime"]): r for r in got} == expected


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_backfill_deliveries_end_as_the_answers_say(spark, where, request, scratch):
    folder = request.getfixturevalue(where)
    answers = {(r.number, r.JPtime, r.attempt): r for r in read_table(spark, folder, "backfill_responses").collect()}
    expected = set()
    for row in migration.backfill_gap(spark, folder).collect():
        n = 1
        while (last := answers.get((row.number, row.JPtime, n))) and last.status in (429, 503):
            n += 1
        outcome = "pending" if not last else "created" if 200 <= last.status < 300 else "rejected"
        told = (last.status, last.doc_id, last.error_type, last.error_reason) if last else (None,) * 4
        expected.add((row.number, row.JPtime, "co2_modbus", n, outcome, *told))
    got = migration.backfill_delivery_statuses(spark, folder, out=f"{scratch}/out")
    assert set(map(tuple, got.collect())) == expected
    dead = spark.read.parquet(f"{scratch}/out/dead_letters").collect()
    assert len(dead) == sum(row[4] != "created" for row in expected) and all(row.source for row in dead)


def inventory(rows):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    counts, first = Counter(), {}
    for name, line_no, line in rows:
        source = (brute.strict_object(line) or {}).get("_source")
        for field, value in source.items() if isinstance(source, dict) else ():
            key = name, field, kinds.get(type(value), "number")
            counts[key] += 1
            first[key] = min(line_no, first.get(key, line_no))
    return {(*key, n, first[key]) for key, n in counts.items()}


def test_field_inventory_finds_every_field(spark, odd):
    rows = [tuple(r) for t in ("co2_hits", "leaf_hits") for r in read_table(spark, odd, t).collect()]
    assert set(map(tuple, files.source_field_inventory(spark, odd).collect())) == inventory(rows)
    made = ['{"_source":{"a":1,"a":"x","\\u0061b":true,"A":null,"q\\"":[{"a":1}],"":{}}}', '{"_source":[]}', '{"_source":{}}', "{", ""]
    made = [("f", i, line) for i, line in enumerate(made, 1)]
    got = set(map(tuple, field_inventory(lines_frame(spark, made)).collect()))
    assert got == inventory(made) and ("f", "a", "string", 1, 1) in got and len(got) == 5


def test_a_folder_of_dumps_is_migrated_whole(spark, scratch):
    folder = f"{scratch}/dumps"
    os.mkdir(folder)
    for name in ("a b.json", "_part.json", ".hidden.json", "c.json.bak", "d.JSON"):
        with open(f"{folder}/{name}", "w") as file:
            file.write(json.dumps({"_source": {"number": name, "JPtime": "2022-01-01T00:00:00"}}) + "\nbroken\n")
    for _ in range(2):
        got = pipelines.migrate_dump_folder(spark, folder, f"{scratch}/out").collect()
        assert sorted((r.number, r.index_name) for r in got) == [
            (".HIDDEN.JSON", "co2_modbus"), ("A B.JSON", "co2_modbus"), ("_PART.JSON", "co2_modbus")
        ]


def test_new_readings_are_loaded_once_whatever_the_batches(spark, tiny, scratch):
    os.makedirs(src := f"{scratch}/incoming")
    _split_by_file(spark, tiny, src)
    target = read_table(spark, tiny, "co2_migrated")
    known = {(r.number, r.JPtime) for r in target.collect()}
    expected, rows = {}, [tuple(r) for r in read_table(spark, tiny, "co2_hits").collect()]
    for name in sorted({row[0] for row in rows}):
        for key, reading in brute.consolidate([row for row in rows if row[0] == name]).items():
            if key not in known:
                expected.setdefault(key, {**reading, "file_name": name, "index_name": "co2_modbus"})
    whole = PS.stream_load_new_readings(spark, tiny).collect()
    assert {(r.number, r.JPtime): r.asDict() for r in whole} == expected
    # In batches of four files, stopped before the last files arrive.
    late = sorted(os.listdir(src))[-3:]
    for name in late:
        os.rename(f"{src}/{name}", f"{scratch}/{name}")
    for _ in range(2):
        stream = S.file_stream(spark, src, "co2_hits", "*.parquet", files_per_batch=4)
        S.load_new_stream(stream, target, f"{scratch}/work", "co2_modbus")
        for name in late:
            if os.path.exists(f"{scratch}/{name}"):
                os.rename(f"{scratch}/{name}", f"{src}/{name}")
    assert {(r.number, r.JPtime): r.asDict() for r in S.loaded_readings(spark, f"{scratch}/work").collect()} == expected
    assert spark.read.parquet(f"{scratch}/work/sent").count() == len(expected)
