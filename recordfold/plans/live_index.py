"""Jobs on the whole live index: what it lacks, where it differs from the dumps, its repair, and moving on from it."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.functions import measures as M
from recordfold.operators.backfill import LIVE_FLOOR
from recordfold.operators.live import live_as_readings
from recordfold.operators.merge import merge_readings
from recordfold.operators.normalize import ACCEPTED, BLANK, classify_lines, normalize_readings, rejected_lines
from recordfold.plans.consolidation import co2_lines, consolidated_readings
from recordfold.plans.live import EXPORT_FIELDS
from recordfold.plans.migration import migrated
from recordfold.schemas import READING_COLUMNS, READING_KEYS
from recordfold.session import cut_lineage, new_work_dir
from recordfold.sinks.bulk import STATUS_FIELDS, bulk_load
from recordfold.sinks.files import dump_envelopes, latest_version, write_ordered_export, write_version
from recordfold.sources.dumps import index_from_file_name, read_dump_export
from recordfold.sources.tables import read_readings, read_table

COMPARED = ["TEMP", "utctime", "RH", "ip", "PPM"]


def live_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the live index; ``part`` is 0 for the feed's and 1 for those of the earlier load."""
    feed, history = (read_table(spark, folder, name) for name in ("co2_live", "co2_live_history"))
    return feed.withColumn("part", F.lit(0)).union(history.withColumn("part", F.lit(1)))


def missing_from_live_index(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the first migration's table that no document of the live index has.

    These are what is left to send of a load that broke off. Rooms compare in upper case.
    """
    there = live_as_readings(live_index(spark, folder)).select(F.col("number").alias("room"), F.col("JPtime").alias("at"))
    return migrated(spark, folder).join(there, F.expr("upper(number) = room AND JPtime = at"), "left_anti")


def _value(column: Column, kind: str) -> Column:
    """A column with NaN as null."""
    return F.when(~F.isnan(column), column) if kind == "double" else column


def live_vs_dumps_overlap(spark: SparkSession, folder: str, before: datetime = LIVE_FLOOR) -> DataFrame:
    """Readings in both the dumps and the live index's history, with the columns in which any document differs."""
    docs = live_as_readings(live_index(spark, folder)).where(F.col("utctime") < F.lit(before))
    docs = docs.withColumn("TEMP", M.fallback_measure(_value(F.col("TEMP"), "double"), F.lit(None).cast("double")))
    kinds = dict(docs.dtypes)
    dumps = consolidated_readings(spark, folder).select(*READING_KEYS, *[F.col(c).alias(f"_d_{c}") for c in COMPARED])
    differs = [
        F.bool_or(~_value(F.col(c), kinds[c]).eqNullSafe(_value(F.col(f"_d_{c}"), kinds[c]))).alias(f"_x_{c}") for c in COMPARED
    ]
    found = docs.join(dumps, READING_KEYS).groupBy(*READING_KEYS).agg(F.count("*").alias("n_docs"), *differs)
    named = F.array_compact(F.array(*[F.when(F.col(f"_x_{c}"), F.lit(c)) for c in COMPARED]))
    return found.select(*READING_KEYS, "n_docs", named.alias("diff_columns"))


def remigrate_live_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the whole live index as dump files, and consolidate them into a new table below ``out``.

    The consolidation reads nothing but the exported files, in the order of index and document id, and
    fails if they hold more or fewer lines than there are documents. Rejected lines are kept beside the table.
    """
    out = out or new_work_dir(spark, "remigration")
    docs = live_index(spark, folder)
    lines = dump_envelopes(docs, EXPORT_FIELDS, also=["part"])
    export = write_ordered_export(lines, f"{out}/dumps", ["index_name", "doc_id", "part"])
    read = read_dump_export(spark, export).withColumn("file_name", index_from_file_name("file_name"))
    classified = cut_lineage(classify_lines(read))
    if (n := classified.count()) != (expected := docs.count()):
        raise RuntimeError(f"{export} holds {n} lines of {expected} documents")
    path = write_version(merge_readings(normalize_readings(classified)), f"{out}/readings")
    rejected_lines(classified).write.parquet(f"{out}/rejects/{path.rsplit('/', 1)[1]}")
    return read_readings(spark, latest_version(spark, f"{out}/readings")).select(*READING_COLUMNS)


def repair_live_index(spark: SparkSession, folder: str) -> DataFrame:
    """What to change so that the live index holds each reading once: updates of kept documents, and deletes.

    Of a reading's documents the one with the smallest id stays. Where it lacks a value, it gains the
    first one of its copies, else that of the dumps. ``deliver_repair`` carries the changes out.
    """
    docs = live_index(spark, folder)
    feed = docs.where("part = 0").select("doc_id")
    history = docs.where("part = 1").join(feed, "doc_id", "left_anti").select(docs.columns)
    return index_repairs(docs.where("part = 0").unionByName(history), consolidated_readings(spark, folder))


def index_repairs(docs: DataFrame, dumps: DataFrame) -> DataFrame:
    """The changes that leave one complete document per reading of ``docs``, whose ids are unique.

    Documents without a room or a valid time aren't readings and stay as they are.
    """
    rows = live_as_readings(docs).where("number IS NOT NULL")
    rows = rows.withColumn("TEMP", M.fallback_measure(_value(F.col("TEMP"), "double"), F.lit(None).cast("double")))
    kinds = dict(rows.dtypes)
    rows = cut_lineage(rows.select("doc_id", *READING_KEYS, *[_value(F.col(c), kinds[c]).alias(c) for c in COMPARED]))
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct("doc_id", c))).alias(f"_f_{c}") for c in COMPARED]
    kept = cut_lineage(rows.groupBy(*READING_KEYS).agg(F.min("doc_id").alias("kept_id"), *firsts))
    copies = rows.join(kept.select(*READING_KEYS, "kept_id"), READING_KEYS).where("doc_id <> kept_id")
    deletes = copies.select(
        "doc_id", F.lit("delete").alias("op_type"), "kept_id", *[F.lit(None).cast(kinds[c]).alias(c) for c in COMPARED]
    )
    spare = dumps.select(*READING_KEYS, *[F.col(c).alias(f"_d_{c}") for c in COMPARED])
    # The first value belongs to the kept document itself, to a copy, or to none of them.
    gained = [
        F.when(F.col(f"_f_{c}").isNull(), _value(F.col(f"_d_{c}"), kinds[c]))
        .when(F.col(f"_f_{c}.doc_id") != F.col("kept_id"), F.col(f"_f_{c}.{c}"))
        .alias(c)
        for c in COMPARED
    ]
    updates = kept.join(spare, READING_KEYS, "left").select(
        F.col("kept_id").alias("doc_id"), F.lit("update").alias("op_type"), "kept_id", *gained
    )
    return updates.dropna("all", subset=COMPARED).unionByName(deletes)


def deliver_repair(changes: DataFrame, send: Callable, out: str) -> DataFrame:
    """Send the changes in chunks through ``send`` and return each with its status, stored below ``out``.

    Updates go first. A reading's copies are deleted only once its update has succeeded, so a value is never
    lost; deletes held back for that reason have a null status. ``out/rejected`` holds all changes that failed.
    """
    spark = changes.sparkSession
    changes = cut_lineage(changes)
    bulk_load(changes.where("op_type = 'update'"), send).write.parquet(f"{out}/statuses/step=1")
    failed = spark.read.parquet(f"{out}/statuses/step=1").where("NOT ok").select("kept_id")
    deletes = changes.where("op_type = 'delete'")
    bulk_load(deletes.join(failed, "kept_id", "left_anti").select(changes.columns), send).write.parquet(f"{out}/statuses/step=2")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATUS_FIELDS]
    held = deletes.join(failed, "kept_id", "left_semi").select(*changes.columns, *nothing)
    held.write.parquet(f"{out}/statuses/step=3")
    statuses = spark.read.parquet(f"{out}/statuses").drop("step")
    statuses.where("NOT ok").select("doc_id", "op_type", "status", "error").write.parquet(f"{out}/rejected")
    return statuses


def retire_source_indices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per dumped index: how many of its readings have arrived in the new system, and how many would be lost with it.

    A reading has arrived if the first migration's table, the live index or a successful answer to the
    backfill has it. All readings that haven't are written below ``out`` as a table ready to load.
    """
    out = out or new_work_dir(spark, "retirement")
    lines = cut_lineage(classify_lines(co2_lines(spark, folder)))
    answered = read_table(spark, folder, "backfill_responses").where("status BETWEEN 200 AND 299")
    sources = migrated(spark, folder), live_as_readings(live_index(spark, folder)), answered
    first, *others = [source.select(F.upper("number").alias("number"), "JPtime") for source in sources]
    for other in others:
        first = first.union(other)
    arrived = cut_lineage(first.distinct())
    readings = normalize_readings(lines)
    write_version(merge_readings(readings).join(arrived, READING_KEYS, "left_anti"), f"{out}/missing")

    held = readings.select("file_name", *READING_KEYS).distinct()
    held = cut_lineage(held.join(arrived.withColumn("there", F.lit(True)), READING_KEYS, "left"))
    lost = F.col("there").isNull()
    per_file = held.groupBy("file_name").agg(
        F.count("*").alias("n_readings"),
        F.count_if(lost).alias("n_missing"),
        F.min(F.when(lost, F.col("JPtime"))).alias("first_missing"),
        F.max(F.when(lost, F.col("JPtime"))).alias("last_missing"),
    )
    holders = held.where(lost).groupBy(*READING_KEYS).agg(F.count("*").alias("n"), F.min("file_name").alias("file_name"))
    sole = holders.where("n = 1").groupBy("file_name").agg(F.count("*").alias("n_sole"))
    all_lines = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("status").isin(BLANK, ACCEPTED)).alias("n_rejected")
    )
    counts = ["n_lines", "n_rejected", "n_readings", "n_missing", "n_sole"]
    joined = all_lines.join(per_file, "file_name", "left").join(sole, "file_name", "left").fillna(0, counts)
    return joined.select("file_name", *counts, "first_missing", "last_missing")
