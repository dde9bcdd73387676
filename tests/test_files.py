"""Dump folders, dump exports, versioned tables and JSON array files on disk."""

import json
import os

import pytest
from pyspark.sql import functions as F

from recordfold.operators.merge import merge_readings
from recordfold.operators.normalize import normalize_readings
from recordfold.plans.live import export_dump
from recordfold.sinks.files import latest_version, write_grouped_lines, write_version
from recordfold.sources.arrays import read_json_arrays
from recordfold.sources.dumps import read_dump_folder, select_files
from recordfold.sources.tables import read_readings, read_table


def _write_dump_folder(spark, folder, out):
    """One line-delimited file per dump file of the table, lines in order."""
    lines = read_table(spark, folder, "co2_hits")
    os.makedirs(out)
    for (name,) in lines.select("file_name").distinct().collect():
        rows = lines.where(F.col("file_name") == name).orderBy("line_no").select("line").collect()
        with open(os.path.join(out, name), "w", encoding="utf-8") as f:
            f.write("".join(r.line + "\n" for r in rows))


def test_dump_folder_gives_same_table(spark, tiny, scratch):
    out = os.path.join(scratch, "jsons")
    _write_dump_folder(spark, tiny, out)
    # Files the folder reader must leave out: a backup copy and a non-dump text.
    with open(os.path.join(out, "co2.json.bak"), "w") as f:
        f.write('{"_source":{"number":"X","JPtime":"2023-01-01T00:00:00"}}\n')
    with open(os.path.join(out, "README.txt"), "w") as f:
        f.write("not a dump\n")
    from_folder = merge_readings(normalize_readings(read_dump_folder(spark, out)))
    from_table = merge_readings(normalize_readings(read_table(spark, tiny, "co2_hits")))
    assert sorted(from_folder.collect()) == sorted(from_table.collect())
    names = {r.file_name for r in read_dump_folder(spark, out).select("file_name").distinct().collect()}
    assert "co2 annex.json" in names and "co2_東棟.json" in names and "co2.json.bak" not in names
    only = read_dump_folder(spark, out, include=["2022_co2.json"])
    assert {r.file_name for r in only.select("file_name").distinct().collect()} == {"2022_co2.json"}


def test_select_files_rules(spark, tiny):
    listing = read_table(spark, tiny, "dump_files")
    got = {r.file_name for r in select_files(listing).collect()}
    assert "_co2_partial.json" in got and ".co2_hidden.json" in got
    assert "co2.json.bak" not in got and "README.txt" not in got and "leaf.json" not in got
    allowed = {r.file_name for r in select_files(listing, allow=["co2.json", "nope.json"]).collect()}
    assert allowed == {"co2.json"}


def test_export_writes_one_folder_per_index(spark, tiny, scratch):
    out = os.path.join(scratch, "export")
    write_grouped_lines(export_dump(spark, tiny), out)
    folders = [d for d in os.listdir(out) if d.startswith("index_name=")]
    assert folders == ["index_name=co2_modbus"]
    lines = spark.read.text(os.path.join(out, folders[0]))
    assert lines.count() == read_table(spark, tiny, "co2_live").count()
    first = json.loads(lines.first().value)
    assert set(first) == {"_index", "_id", "_source"}


def test_versions_keep_old_table_readable(spark, tiny, scratch):
    root = os.path.join(scratch, "table")
    table = merge_readings(normalize_readings(read_table(spark, tiny, "co2_hits")))
    first = write_version(table, root, "00000001")
    assert latest_version(spark, root) == first
    # A version folder without its commit marker does not count.
    os.makedirs(os.path.join(root, "v=00000002", "jst_month=2023-01"))
    assert latest_version(spark, root) == first
    back = read_readings(spark, first)
    assert sorted(back.collect()) == sorted(table.collect())
    months = {d for d in os.listdir(first) if d.startswith("jst_month=")}
    assert "jst_month=2023-01" in months


def test_json_array_files(spark, scratch):
    # Made-up array files: two good ones and a deny-listed one.
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"x": 1}, {"x": 2.50}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('[\n{"y": "東"}\n]')
    with open(os.path.join(folder, "test_co2.json"), "w") as f:
        f.write("not json")
    got = sorted((r.file_name, r.position, json.loads(r.source)) for r in read_json_arrays(spark, folder).collect())
    assert got == [("a.json", 1, {"x": 1}), ("a.json", 2, {"x": 2.5}), ("b.json", 1, {"y": "東"})]
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "c.json"), "w") as f:
        f.write('{"not": "an array"}')
    try:
        read_json_arrays(spark, bad).collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_json_array_files_are_read_in_parts(spark, scratch):
    # Made-up documents with marks inside strings, nested values and elements longer than a part.
    documents = [{"n": i, "text": '}],[{"\\' * (i % 7), "nested": [{"a": [i, {}]}, "]"]} for i in range(60)] + [{"long": "}{," * 400}, {}, 7, [1, [2]]]
    folder = os.path.join(scratch, "arrays")
    os.makedirs(folder)
    files = {"a.json": json.dumps(documents), "b.json": json.dumps(documents[::-1], indent=3) + "\n", "empty.json": " [ ] "}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    bad = ['[{"a": 1}]}', '[{"a": 1},]', '[{"a": 1}', '[{"a": 1}] 2 [{"a": 3}]', '[{"a": 1}, , {"a": 1}]', '[{"a": 1]}', "[1}", "[,]", '{"a": [1]}', " ", '[{"a": 1}],[2]', "[1] ]"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = sorted((r.file_name, r.position, json.loads(r.source)) for r in read_json_arrays(spark, folder).collect())
        assert got == [("a.json", i, x) for i, x in enumerate(documents, 1)] + [("b.json", i, x) for i, x in enumerate(documents[::-1], 1)]
        for i, text in enumerate(bad):
            os.makedirs(f"{scratch}/bad{i}")
            with open(f"{scratch}/bad{i}/c.json", "w") as f:
                f.write(text)
            with pytest.raises(Exception, match="not one JSON array"):
                read_json_arrays(spark, f"{scratch}/bad{i}").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_select_indices_needs_text_index(spark):
    from conftest import lines_frame
    from recordfold.sources.dumps import select_indices

    # Made-up envelopes: text and numeric index names, a non-object line and trailing text.
    rows = [
        ("a.json", 1, '{"_index":"co2_a","_source":{}}'),
        ("a.json", 2, '{"_index":"2023_co2","_source":{}}'),
        ("a.json", 3, '{"_index":2023,"_source":{}}'),
        ("a.json", 4, '[{"_index":"co2"}]'),
        ("a.json", 5, '{"_index":"co2"} tail'),
        ("a.json", 6, '{"_index":"leaf"}'),
        ("a.json", 7, '{"_index":"CO2"}'),
    ]
    got = {(r.line_no, r.index_name) for r in select_indices(lines_frame(spark, rows)).collect()}
    assert got == {(1, "co2_a"), (2, "2023_co2")}
    everything = {r.line_no for r in select_indices(lines_frame(spark, rows), ".*").collect()}
    assert everything == {1, 2, 6, 7}
