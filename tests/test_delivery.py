"""Delivery, versions and line parsing on small inputs built here."""

import os

import pytest
from conftest import lines_frame
from pyspark.sql import functions as F

from recordfold.functions.timestamps import instant_utc, wall_clock
from recordfold.operators.normalize import classify_lines
from recordfold.plans import bulk, pipelines
from recordfold.sinks.bulk import bulk_load, stage_requests
from recordfold.sinks.files import latest_version, write_version
from recordfold.sources.tables import read_readings


@pytest.fixture
def actions(spark):
    return spark.createDataFrame(
        [("A-1", "co2", '{"n":1}', "one"), ("A-2", "co2", '{"n":2}', None)],
        "number string, target_index string, source string, doc_id string",
    )


def test_staged_requests_carry_ids_and_statuses_carry_keys(spark, actions, scratch):
    path = os.path.join(scratch, "requests")
    statuses = {r["number"]: r for r in stage_requests(actions, path).collect()}
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert '{"create":{"_index":"co2","_id":"one"}}' in lines and '{"n":2}' in lines
    assert statuses["A-1"]["target_index"] == "co2" and statuses["A-1"]["chunk_no"] == 0
    # Nothing has answered yet.
    assert all(row["ok"] is None and row["status"] is None for row in statuses.values())
    assert f'"_id":"{statuses["A-2"]["doc_id"]}"' in "".join(lines)


def test_failed_actions_keep_their_documents(actions):
    def down(rows):
        raise RuntimeError("target unavailable")

    rows = bulk_load(actions, down).collect()
    assert {(r["number"], r["source"], r["status"], r["ok"]) for r in rows} == {
        ("A-1", '{"n":1}', 0, False), ("A-2", '{"n":2}', 0, False)
    }


def test_resending_goes_on_through_outages_and_throttles(spark, scratch):
    spark.createDataFrame(
        [(1, 1, "co2", None, 429), (2, 1, "co2", "d2", 201), (3, 1, "co2", None, 503)],
        "action_no long, attempt int, index_name string, doc_id string, status int",
    ).write.parquet(os.path.join(scratch, "bulk_responses.parquet"))
    documents = spark.createDataFrame(
        [(n, "co2", f'{{"n":{n}}}', f"id{n}") for n in (1, 2, 3)],
        "action_no long, target_index string, source string, doc_id string",
    ).coalesce(1)
    marks = os.path.join(scratch, "sent")
    os.mkdir(marks)

    def send(rows):
        sent = len(os.listdir(marks))
        open(os.path.join(marks, str(sent)), "w").close()
        assert all(row["source"] == f'{{"n":{row["action_no"]}}}' for row in rows)
        if sent < 1:
            raise ConnectionError("down")
        return [{"status": 429 if sent < 8 else 400 if row["action_no"] == 3 else 201} for row in rows]

    rows = {r["action_no"]: r for r in bulk.resend_until_settled(spark, scratch, send, documents).collect()}
    assert {n: (r["status"], r["succeeded"], r["settled"]) for n, r in rows.items()} == {
        1: (201, True, True), 3: (400, False, True)
    }
    assert rows[1]["doc_id"] == "id1" and rows[1]["attempts"] > 6


def test_actions_without_a_target_or_a_document_are_not_settled(spark, scratch):
    spark.createDataFrame(
        [(1, 1, "co2", None, 429), (3, 1, "co2", None, 503)],
        "action_no long, attempt int, index_name string, doc_id string, status int",
    ).write.parquet(os.path.join(scratch, "bulk_responses.parquet"))
    documents = spark.createDataFrame([(1, "co2", "{}")], "action_no long, target_index string, source string")
    staged = bulk.resend_until_settled(spark, scratch, None, documents).collect()
    sent = bulk.resend_until_settled(spark, scratch, lambda rows: [{"status": 201}] * len(rows), documents).collect()
    assert {(r["action_no"], r["status"], r["settled"]) for r in staged} == {(1, None, False), (3, None, False)}
    assert {(r["action_no"], r["status"], r["settled"]) for r in sent} == {(1, 201, True), (3, None, False)}


def test_a_version_written_after_pruning_is_the_newest(spark, tiny, scratch):
    table = read_readings(spark, os.path.join(tiny, "co2_migrated.parquet")).limit(5)
    write_version(table, scratch, label="00000005-kept")
    path = write_version(table, scratch)
    assert latest_version(spark, scratch) == path and "v=00000006-" in path


def test_the_newest_consolidated_table_is_loaded(spark, tiny, scratch):
    with pytest.raises(ValueError, match="run consolidate first"):
        pipelines.load(spark, tiny, scratch)
    table = pipelines.consolidate(spark, tiny, scratch).where("output = 'readings'").first()
    loaded = pipelines.load(spark, tiny, scratch).first()
    assert (loaded["n_staged"], loaded["n_delivered"], loaded["n_failed"]) == (table["n_rows"], 0, 0)
    loaded = pipelines.load(spark, tiny, scratch, send=lambda rows: [{"status": 201}] * len(rows)).first()
    assert (loaded["n_staged"], loaded["n_delivered"], loaded["n_failed"]) == (0, table["n_rows"], 0)


def test_a_line_is_exactly_one_object(spark):
    # Lines damaged on purpose.
    good = '{"_index":"i","_source":{"number":"a","JPtime":"2023-01-02T03:04:05+19:00"}}'
    lines = [good, good + good, good + " junk", good + "}", "　", " " + good + " ", "[" + good + "]"]
    found = classify_lines(lines_frame(spark, [("f.json", i, line) for i, line in enumerate(lines)]))
    status = [r["status"] for r in found.orderBy("line_no").collect()]
    assert status == ["accepted", "bad_json", "bad_json", "bad_json", "blank", "accepted", "bad_json"]


def test_any_offset_of_a_day_is_a_time(spark):
    text = F.lit("2023-01-02T03:04:05.5-23:30")
    row = spark.range(1).select(
        wall_clock(text).cast("string"), instant_utc(text, 0).cast("string"), wall_clock(F.lit("2023-01-02T03:04:05+24:00"))
    ).first()
    assert list(row) == ["2023-01-02 03:04:05.5", "2023-01-03 02:34:05.5", None]
