"""File outputs: dump exports, document copies and versioned canonical tables."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.schemas import READING_COLUMNS


def dump_envelopes(docs: DataFrame, fields, index_col: str = "index_name", id_col: str = "doc_id", also=()) -> DataFrame:
    """Dump lines ``{"_index","_id","_source":{...}}`` with the non-null ``fields`` of each document.

    Columns in ``also`` are carried along beside the line.
    """
    line = F.to_json(
        F.struct(
            F.col(index_col).alias("_index"),
            F.col(id_col).alias("_id"),
            F.struct(*[F.col(f) for f in fields]).alias("_source"),
        )
    )
    return docs.select(F.col(index_col).alias("index_name"), F.col(id_col).alias("doc_id"), line.alias("line"), *also)


def write_grouped_lines(df: DataFrame, path: str, group_col: str = "index_name", text_col: str = "line") -> None:
    """Write text lines into one folder per ``group_col`` value (``<group_col>=<value>/``)."""
    df.select(group_col, text_col).write.partitionBy(group_col).text(path)


def write_ordered_export(lines: DataFrame, path: str, order) -> str:
    """Write dump lines into one folder per index, in the given order whatever their partitioning.

    The order begins with ``index_name``. Part files are numbered and sorted by it, which is what
    ``read_dump_export`` follows. Returns ``path``.
    """
    write_grouped_lines(lines.repartitionByRange(*order).sortWithinPartitions(*order), path)
    return path


def write_readings(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a canonical table as Parquet, partitioned by Japan month of ``JPtime``."""
    (
        df.select(*READING_COLUMNS, F.substring(F.col("JPtime").cast("string"), 1, 7).alias("jst_month"))
        # Range partitioning keeps a busy month spread over many tasks and
        # leaves each task with one or two month folders of sorted rows.
        .repartitionByRange("jst_month", "number", "JPtime")
        .write.mode(mode)
        .partitionBy("jst_month")
        .parquet(path)
    )


def _versions(spark: SparkSession, root: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    done = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    return sorted(done)


def latest_version(spark: SparkSession, root: str):
    """Path of the newest complete version below ``root``, or None."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def write_version(df: DataFrame, root: str, label: str | None = None) -> str:
    """Write ``df`` as a new version below ``root`` and return its path.

    Versions are ``v=<label>`` folders; a version counts once Spark has
    committed it (its ``_SUCCESS`` marker), so readers of ``latest_version``
    keep seeing the previous one until the new one is complete. Without a
    ``label`` the version gets the highest number so far plus one, so it is the
    newest even where older ones have been pruned. A version with a ``label``
    replaces what an interrupted attempt under the same label has left.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    if label is not None:
        write_readings(df, f"{root}/v={label}", mode="overwrite")
        return f"{root}/v={label}"
    numbers = [int(m[1]) for m in map(re.compile(r"v=(\d+)").match, _versions(spark, root)) if m]
    path = f"{root}/v={max(numbers, default=-1) + 1:08d}-{uuid.uuid4().hex[:8]}"
    write_readings(df, path)
    return path
