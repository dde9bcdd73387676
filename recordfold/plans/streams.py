"""Streaming jobs over a project folder, run to completion on the files present.

Each job streams one table's Parquet files and returns the result read back from
its output. Checkpoint and output are kept in the folder ``work``; a job started
again with the same folder takes only new files. Without it, each call gets a
fresh folder below the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from recordfold.session import new_work_dir
from recordfold.sources.tables import read_table, table_path
from recordfold.streaming import jobs as S


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of a project table's files, whether the table is one Parquet file or a folder of them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return S.file_stream(spark, table_path(folder, table), table, files_per_batch=files_per_batch)
    return S.file_stream(spark, folder, table, f"{table}.parquet", files_per_batch=files_per_batch)


def merge_stream_dumps(spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The first migration's table kept current as CO2 dump files stream in; rejected lines go to ``rejects`` below ``work``."""
    work = work or new_work_dir(spark, "merge-stream")
    base = read_table(spark, folder, "co2_migrated")
    lines = table_stream(spark, folder, "co2_hits", files_per_batch=files_per_batch)
    S.merge_stream(lines, f"{work}/table", f"{work}/checkpoint", f"{work}/rejects")
    return S.current_table(spark, f"{work}/table", base)


def stream_load_new_readings(
    spark: SparkSession, folder: str, work: str | None = None, files_per_batch: int | None = None, target_index: str = "co2_modbus"
) -> DataFrame:
    """Readings that the first migration's table lacks, each sent once when the first dump file with it streams in."""
    work = work or new_work_dir(spark, "load-stream")
    lines = table_stream(spark, folder, "co2_hits", files_per_batch=files_per_batch)
    S.load_new_stream(lines, read_table(spark, folder, "co2_migrated"), work, target_index)
    return S.loaded_readings(spark, work)


def stream_live_hourly_stats(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Hourly per-room statistics of the live index, maintained as documents stream in."""
    work = work or new_work_dir(spark, "live-hourly")
    S.live_hourly_stream(table_stream(spark, folder, "co2_live"), f"{work}/out", f"{work}/cp")
    return S.live_hourly_result(spark, f"{work}/out")


def stream_live_dedupe(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One live document per room and instant, kept as documents stream in."""
    work = work or new_work_dir(spark, "live-dedupe")
    S.live_dedupe_stream(table_stream(spark, folder, "co2_live"), f"{work}/out", f"{work}/cp")
    return S.live_dedupe_result(spark, f"{work}/out")


def stream_bulk_outcomes(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final outcome of each bulk-load action, tracked as responses stream in."""
    work = work or new_work_dir(spark, "bulk-outcomes")
    stream = table_stream(spark, folder, "bulk_responses")
    S.bulk_outcome_stream(stream, f"{work}/out", f"{work}/cp")
    return S.bulk_outcome_result(spark, f"{work}/out")


def stream_trip_copy(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Trip-log documents copied exactly once as dump files stream in."""
    work = work or new_work_dir(spark, "trip-copy")
    S.trip_copy_stream(table_stream(spark, folder, "leaf_hits"), f"{work}/out", f"{work}/cp")
    return spark.read.schema("file_name string, line_no bigint, index_name string, source string").parquet(f"{work}/out")


def stream_consolidate_rejects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Quarantine of bad CO2 dump lines, written file by file as dumps stream in."""
    work = work or new_work_dir(spark, "rejects")
    S.rejects_stream(table_stream(spark, folder, "co2_hits"), f"{work}/out", f"{work}/cp")
    return spark.read.schema("file_name string, line_no bigint, reason string, line string").parquet(f"{work}/out")
