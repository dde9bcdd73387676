"""Readers for the tables of a migration project, stored as Parquet in one folder.

A project folder holds ``<name>.parquet`` for each table: ``co2_hits`` and
``leaf_hits`` (dump lines), ``co2_migrated`` (canonical table of the first
migration), ``co2_live`` and ``co2_live_history`` (live index documents), ``leaf_target`` (trip logs in
the target store), ``bulk_responses``, ``backfill_responses`` and ``dump_files``. Explicit schemas keep
scans pruned to the columns a job uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordfold.schemas import (
    BULK_RESPONSE_SCHEMA,
    DUMP_LINE_SCHEMA,
    LIVE_SCHEMA,
    READING_SCHEMA,
)

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("dump_dir", T.StringType()),
        T.StructField("list_pos", T.IntegerType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "co2_hits": DUMP_LINE_SCHEMA,
    "leaf_hits": DUMP_LINE_SCHEMA,
    "co2_migrated": READING_SCHEMA,
    "co2_live": LIVE_SCHEMA,
    "co2_live_history": LIVE_SCHEMA,
    "leaf_target": TARGET_SCHEMA,
    "bulk_responses": BULK_RESPONSE_SCHEMA,
    "dump_files": LISTING_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, keys=("file_name", "line_no")) -> DataFrame:
    """Spread an input read in fewer tasks than the cluster has cores.

    A large input already arrives in many splits and is returned unchanged, so
    this adds no shuffle at scale; a small file with one row group would
    otherwise be parsed by a single task. Rows are hashed on ``keys`` (unique
    per row), which spreads them evenly without the sort a round-robin
    repartition needs to stay deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read one project table with its known schema.

    ``spread_out`` spreads a table read in fewer tasks than there are cores
    (see ``spread``); use it for tables whose rows are expensive to parse.
    """
    reader = spark.read
    if name in SCHEMAS:
        schema = SCHEMAS[name]
        if name == "co2_migrated":
            schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return spread(df) if spread_out and "line_no" in df.columns else df


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a canonical readings table (any layout Spark's Parquet reader discovers).

    Partition folders such as ``jst_month=`` prune the scan but are not returned.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in READING_SCHEMA.fields])
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in READING_SCHEMA.fields])
