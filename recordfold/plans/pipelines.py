"""End-to-end jobs that write their results: what a scheduled run executes.

Each job reads a project folder, writes below an output root and returns a
small summary frame. Jobs on dump lines take them from ``lines`` instead, if given:
see ``read_dump_folder`` and ``read_dump_export``. Outputs are versioned or overwritten whole, so a rerun
after a stop leaves the same result.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators.audit import count_per_file
from recordfold.operators.documents import copied_documents
from recordfold.operators.merge import merge_incremental, merge_readings
from recordfold.operators.normalize import classify_lines, normalize_readings, rejected_lines
from recordfold.plans.consolidation import co2_lines
from recordfold.plans.live import export_dump
from recordfold.plans.migration import backfill_gap, bounds, migrated
from recordfold.plans.trips import trip_lines
from recordfold.operators import backfill as B
from recordfold.session import cut_lineage, new_work_dir
from recordfold.sinks.bulk import bulk_actions, bulk_load, stage_requests
from recordfold.sinks.files import latest_version, write_grouped_lines, write_version
from recordfold.sources.dumps import read_dump_export, read_dump_folder
from recordfold.sources.tables import read_readings


def consolidate(spark: SparkSession, folder: str, out: str, lines: DataFrame | None = None, **options) -> DataFrame:
    """Consolidate the CO2 dumps: quarantine rejects, write the canonical table as a new version.

    Lines are parsed once (materialised in the shared checkpoint folder) and
    feed both outputs. Returns one row per output with its path and row count.
    """
    classified = cut_lineage(classify_lines(lines or co2_lines(spark, folder)))
    table = merge_readings(normalize_readings(classified, **options))
    path = write_version(table, f"{out}/readings")
    rejects = f"{out}/rejects/{path.rsplit('/', 1)[1]}"
    rejected_lines(classified).write.parquet(rejects)
    return _summary(spark, [("readings", path), ("rejects", rejects)])


def migrate_dump_folder(
    spark: SparkSession, dumps: str, out: str | None = None, target_index: str = "co2_modbus", send=None
) -> DataFrame:
    """The whole first migration of a folder of dump files; returns the readings as they are delivered.

    Consolidates all files into a new table version below ``out``, with rejected lines beside it, and
    delivers the newest complete version in chunks of 100. Without ``send`` the actions are staged.
    """
    out = out or new_work_dir(spark, "migration")
    consolidate(spark, "", out, lines=read_dump_folder(spark, dumps))
    load(spark, "", out, send)
    table = read_readings(spark, latest_version(spark, f"{out}/readings"))
    return table.withColumn("index_name", F.lit(target_index))


def apply_dumps(spark: SparkSession, folder: str, out: str, lines: DataFrame | None = None) -> DataFrame:
    """Apply the consolidated dumps to the newest table version (or the first migration's table)."""
    current = latest_version(spark, f"{out}/readings")
    table = read_readings(spark, current) if current else migrated(spark, folder)
    batch = merge_readings(normalize_readings(lines or co2_lines(spark, folder)))
    path = write_version(merge_incremental(table, batch), f"{out}/readings")
    return _summary(spark, [("readings", path)])


def backfill(spark: SparkSession, folder: str, out: str, send=None) -> DataFrame:
    """Deliver the backfill gap as create actions in chunks of 100; keep statuses and failures.

    Without ``send`` the actions are staged as bulk request files. Each run has a
    folder of its own below ``out``. Returns the gap summary with the numbers of
    staged, delivered and failed actions.
    """
    gap = cut_lineage(backfill_gap(spark, folder))
    path = _deliver(bulk_actions(gap, id_cols=["number", "JPtime"]), out, send)
    statuses = spark.read.parquet(f"{path}/statuses")
    lo, hi = bounds(spark, folder)
    summary = B.gap_summary(spark, lo, hi, gap)
    return summary.select(
        "*",
        statuses.agg(F.count_if(F.col("ok").isNull())).scalar().alias("n_staged"),
        statuses.agg(F.count_if(F.col("ok"))).scalar().alias("n_delivered"),
        statuses.agg(F.count_if(~F.col("ok"))).scalar().alias("n_failed"),
    )


def load(spark: SparkSession, folder: str, out: str, send=None) -> DataFrame:
    """Deliver the newest consolidated table below ``out`` (see ``consolidate``) as create actions.

    Returns the run's folder, with requests if staged, statuses and failures, and how many
    actions were staged, delivered and failed.
    """
    current = latest_version(spark, f"{out}/readings")
    if current is None:
        raise ValueError(f"no consolidated table below {out}; run consolidate first")
    path = _deliver(bulk_actions(read_readings(spark, current), id_cols=["number", "JPtime"]), out, send)
    statuses = spark.read.parquet(f"{path}/statuses")
    return statuses.agg(
        F.lit(path).alias("path"), F.count_if(F.col("ok").isNull()).alias("n_staged"), F.count_if("ok").alias("n_delivered"), F.count_if(~F.col("ok")).alias("n_failed")
    )


def _deliver(actions: DataFrame, out: str, send=None) -> str:
    """Send or stage actions, and store statuses and failures in a new folder below ``out``."""
    path = f"{out}/delivery-{uuid.uuid4().hex[:12]}"
    statuses = bulk_load(actions, send) if send else stage_requests(actions, f"{path}/requests")
    statuses.write.parquet(f"{path}/statuses")
    actions.sparkSession.read.parquet(f"{path}/statuses").where("NOT ok").write.parquet(f"{path}/failures")
    return path


def copy_trips(spark: SparkSession, folder: str, out: str, lines: DataFrame | None = None) -> DataFrame:
    """Copy every trip log unchanged into one folder per index; return lines and documents per file.

    Each run writes a new folder below ``out``, named in the column ``path``.
    """
    path = f"{out}/documents-{uuid.uuid4().hex[:12]}"
    lines = lines or trip_lines(spark, folder)
    docs = cut_lineage(copied_documents(lines))
    write_grouped_lines(docs, path, "index_name", "source")
    counts = count_per_file(classify_lines(lines)).select("file_name", "n_lines")
    copied = docs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_documents"))
    return counts.join(copied, "file_name", "left").fillna(0, ["n_documents"]).withColumn("path", F.lit(path))


def export(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the live index as dump lines into one folder per index below ``out``; return lines per index."""
    path = f"{out}/export-{uuid.uuid4().hex[:12]}"
    write_grouped_lines(export_dump(spark, folder), path)
    return read_dump_export(spark, path).groupBy("file_name").agg(F.lit(path).alias("path"), F.count("*").alias("n_lines"))


def _summary(spark: SparkSession, outputs) -> DataFrame:
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in outputs]
    return spark.createDataFrame(rows, "output string, path string, n_rows bigint")
