import json
import os

from recordfold.plans import pipelines
from recordfold.plans.consolidation import consolidated_readings, rejected_readings
from recordfold.plans.migration import backfill_gap, merge_incremental_dumps
from recordfold.plans.trips import copy_trip_logs
from recordfold.sinks.files import latest_version
from recordfold.sources.dumps import read_dump_export
from recordfold.sources.tables import read_readings, read_table


def test_consolidate_rerun_gives_same_table(spark, tiny, scratch):
    out = os.path.join(scratch, "out")
    first = {r.output: r for r in pipelines.consolidate(spark, tiny, out).collect()}
    again = {r.output: r for r in pipelines.consolidate(spark, tiny, out).collect()}
    assert first["readings"].path != again["readings"].path
    a = sorted(read_readings(spark, first["readings"].path).collect())
    b = sorted(read_readings(spark, again["readings"].path).collect())
    assert a == b == sorted(consolidated_readings(spark, tiny).collect())
    assert again["rejects"].n_rows == rejected_readings(spark, tiny).count()
    assert latest_version(spark, f"{out}/readings") == again["readings"].path


def test_apply_dumps_then_backfill_and_copy(spark, tiny, scratch):
    out = os.path.join(scratch, "out")
    row = pipelines.apply_dumps(spark, tiny, out).collect()[0]
    assert sorted(read_readings(spark, row.path).collect()) == sorted(merge_incremental_dumps(spark, tiny).collect())
    summary = pipelines.backfill(spark, tiny, os.path.join(scratch, "bf")).collect()[0]
    assert summary.n_gap == backfill_gap(spark, tiny).count() == summary.n_staged
    assert summary.n_delivered == summary.n_failed == 0
    counts = {r.file_name: r for r in pipelines.copy_trips(spark, tiny, os.path.join(scratch, "trips")).collect()}
    assert sum(r.n_documents for r in counts.values()) == copy_trip_logs(spark, tiny).count()
    (path,) = {r.path for r in counts.values()}
    folders = sorted(d for d in os.listdir(path) if d.startswith("index_name="))
    assert folders == sorted(f"index_name={f[:-5]}" for f in counts)
    # A second run writes beside the first.
    assert pipelines.copy_trips(spark, tiny, os.path.join(scratch, "trips")).first().path != path


def test_exported_lines_can_be_consolidated(spark, tiny, scratch):
    exported = pipelines.export(spark, tiny, scratch).collect()
    lines = read_dump_export(spark, exported[0].path)
    live = {r.doc_id: r for r in read_table(spark, tiny, "co2_live").collect()}
    assert sum(r.n_lines for r in exported) == len(live)
    assert lines.select("file_name", "line_no").distinct().count() == len(live)
    for row in lines.collect():
        document = json.loads(row.line)
        own = live.pop(document["_id"])
        assert row.file_name == f"{document['_index']}.json" == f"{own.index_name}.json"
        assert document["_source"].get("number") == own.number and document["_source"].get("TEMP") == own.TEMP
    assert not live
    outputs = {r.output: r for r in pipelines.consolidate(spark, tiny, f"{scratch}/out", lines=lines).collect()}
    assert outputs["readings"].n_rows > 0
