"""Streams equal their batch jobs, file by file and across restarts."""

import os

from pyspark.sql import functions as F

from recordfold.operators.merge import merge_incremental, merge_readings
from recordfold.operators.normalize import classify_lines, normalize_readings, rejected_lines
from recordfold.plans import bulk as PB
from recordfold.plans import streams as PS
from recordfold.plans import trips as PT
from recordfold.schemas import READING_COLUMNS
from recordfold.sources.tables import read_table
from recordfold.streaming import jobs as S


def _split_by_file(spark, folder, out):
    """Write the dump lines of each dump file as its own Parquet file, in file-name order."""
    lines = read_table(spark, folder, "co2_hits")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        path = f"{out}/part-{i:03d}"
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(out, f"{i:03d}.parquet"))
                os.utime(os.path.join(out, f"{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return names


def test_merge_stream_file_by_file_equals_batch(spark, tiny, scratch):
    src = f"{scratch}/incoming"
    os.makedirs(src)
    names = _split_by_file(spark, tiny, src)
    base = read_table(spark, tiny, "co2_migrated")
    root, cp = f"{scratch}/table", f"{scratch}/cp"
    S.merge_stream(S.file_stream(spark, src, "co2_hits", "*.parquet", files_per_batch=1), root, cp)
    streamed = S.current_table(spark, root, base)
    batch = merge_incremental(base, merge_readings(normalize_readings(read_table(spark, tiny, "co2_hits"))))
    assert sorted(streamed.collect()) == sorted(batch.select(*READING_COLUMNS).collect())
    batches = lambda: spark.read.parquet(root).groupBy("_batch").count().collect()
    once = sorted(batches())
    assert len(once) == len(names)
    # A restart with nothing new applies nothing again.
    S.merge_stream(S.file_stream(spark, src, "co2_hits", "*.parquet", files_per_batch=1), root, cp)
    assert sorted(batches()) == once
    S.rejects_stream(S.file_stream(spark, src, "co2_hits", "*.parquet", files_per_batch=1), f"{scratch}/rejects", f"{scratch}/rejects_cp")
    rejects = spark.read.parquet(f"{scratch}/rejects")
    expected = rejected_lines(classify_lines(read_table(spark, tiny, "co2_hits")))
    assert sorted(rejects.select("file_name", "line_no", "reason").collect()) == sorted(
        expected.select("file_name", "line_no", "reason").collect()
    )


def test_stream_jobs_equal_batch_jobs(spark, tiny):
    assert sorted(PS.stream_trip_copy(spark, tiny).collect()) == sorted(PT.copy_trip_logs(spark, tiny).collect())
    got = PS.stream_bulk_outcomes(spark, tiny).collect()
    assert sorted(got) == sorted(PB.bulk_action_outcomes(spark, tiny).collect())
    rej = PS.stream_consolidate_rejects(spark, tiny)
    from recordfold.plans.consolidation import rejected_readings

    assert sorted(rej.collect()) == sorted(rejected_readings(spark, tiny).collect())
    dedupe = PS.stream_live_dedupe(spark, tiny)
    from recordfold.operators.live import valid_live

    exp = valid_live(read_table(spark, tiny, "co2_live")).groupBy("number", "utc").agg(F.min("doc_id").alias("doc_id"))
    assert sorted(dedupe.select("doc_id", "number", "utc").collect()) == sorted(exp.select("doc_id", "number", "utc").collect())


def test_stream_restart_does_not_double_count(spark, tiny, scratch):
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    live = lambda: S.file_stream(spark, tiny, "co2_live", "co2_live.parquet")
    S.live_hourly_stream(live(), out, cp)
    first = sorted(S.live_hourly_result(spark, out).collect())
    S.live_hourly_stream(live(), out, cp)
    assert sorted(S.live_hourly_result(spark, out).collect()) == first


def test_dedupe_and_outcome_streams_survive_restart(spark, tiny, scratch):
    live = lambda: S.file_stream(spark, tiny, "co2_live", "co2_live.parquet")
    out, cp = f"{scratch}/dedupe", f"{scratch}/dedupe_cp"
    S.live_dedupe_stream(live(), out, cp)
    first = sorted(S.live_dedupe_result(spark, out).collect())
    S.live_dedupe_stream(live(), out, cp)
    assert sorted(S.live_dedupe_result(spark, out).collect()) == first
    assert len(first) == len({(r.number, r.utc) for r in first})
    responses = lambda: S.file_stream(spark, tiny, "bulk_responses", "bulk_responses.parquet")
    out, cp = f"{scratch}/outcomes", f"{scratch}/outcomes_cp"
    S.bulk_outcome_stream(responses(), out, cp)
    once = sorted(S.bulk_outcome_result(spark, out).collect())
    S.bulk_outcome_stream(responses(), out, cp)
    assert sorted(S.bulk_outcome_result(spark, out).collect()) == once == sorted(PB.bulk_action_outcomes(spark, tiny).collect())


def test_stream_goes_on_after_a_stop_between_write_and_commit(spark, scratch):
    # Made-up live documents in two files; the second arrives after the stop.
    columns = "doc_id string, number string, JPtime string, utctime string, TEMP double, RH double, PPM double, ip string, index_name string"
    src, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    os.makedirs(src)
    run = lambda: S.live_hourly_stream(S.file_stream(spark, src, "co2_live"), out, cp)
    result = lambda: [tuple(r)[2:5] for r in S.live_hourly_result(spark, out).collect()]
    run()
    assert result() == []

    def arrive(doc_id, temp):
        row = (doc_id, "A", None, "2023-06-01T10:20:00", temp, None, 400.0, None, "co2")
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(src)

    arrive("a", 20.0)
    run()
    assert result() == [(1, 20.0, None)]
    # Without its commit record, the batch counts as written but not finished.
    for name in os.listdir(f"{cp}/commits"):
        os.remove(f"{cp}/commits/{name}")
    arrive("b", 30.0)
    run()
    assert result() == [(2, 25.0, None)]


def test_tables_stored_as_folders_stream_whole(spark, tiny, scratch):
    for name in ("co2_hits", "leaf_hits", "co2_live", "bulk_responses"):
        read_table(spark, tiny, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (PS.stream_trip_copy, PS.stream_consolidate_rejects, PS.stream_live_dedupe, PS.stream_bulk_outcomes):
        found = sorted(job(spark, scratch).collect())
        assert found and found == sorted(job(spark, tiny).collect())
