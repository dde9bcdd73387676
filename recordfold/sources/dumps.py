"""Dump lines: one JSON envelope per line, grouped in files named ``<index>.json``.

Two layouts are supported. A *line table* already holds ``file_name``,
``line_no`` and ``line`` (for example Parquet written by an export job); a
*dump folder* holds the raw line-delimited files. Both give the same columns,
so every later job works on either.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators.normalize import is_one_value, parsed_once
from recordfold.schemas import DUMP_LINE_SCHEMA
from recordfold.session import new_work_dir


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of dump lines (``file_name``, ``line_no``, ``line``)."""
    return spark.read.schema(DUMP_LINE_SCHEMA).parquet(path)


def decoded_file_name(meta_name: Column) -> Column:
    """Decode the percent-encoded ``_metadata.file_name`` (``a%20b.json`` -> ``a b.json``)."""
    return F.url_decode(F.regexp_replace(meta_name, r"\+", "%2B"))


def _shown_copies(spark: SparkSession, folder: str) -> str | None:
    """A work folder with copies of the dumps whose names Spark hides, each with an ``x`` before its name."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    store, work = path(folder).getFileSystem(conf), None
    for status in store.listStatus(path(folder)):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(("_", ".")) and name.endswith(".json"):
            work = work or new_work_dir(spark, "hidden-dumps")
            target = path(work, f"x{name}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(store, status.getPath(), target.getFileSystem(conf), target, False, conf)
    return work


def read_dump_folder(spark: SparkSession, folder: str, include=None) -> DataFrame:
    """Read a folder of line-delimited dump files.

    All top-level files whose names end in ``.json`` are read, case-sensitively. ``include``, when
    given, keeps only those file names (exact), applied on the file metadata before any line is
    parsed. ``line_no`` orders lines within a file (it grows with the position of the line, but is
    not its number).

    Spark's file reader skips names that begin with ``_`` or ``.``. Such files are copied to a work
    folder first, one after the other through Spark's driver; they are usually few.
    """
    raw = _folder_lines(spark, folder)
    hidden = _shown_copies(spark, folder)
    if hidden:
        raw = raw.union(_folder_lines(spark, hidden).withColumn("file_name", F.substr("file_name", F.lit(2))))
    if include is not None:
        raw = raw.where(F.col("file_name").isin(list(include)))
    return raw


def _folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    # The lower 33 bits of the id count rows within a task. A full-size split
    # sits alone in its task and holds fewer lines than bytes, so the split's
    # byte offset plus that count orders the lines of one file, without a shuffle.
    row_in_task = F.monotonically_increasing_id() % F.lit(1 << 33)
    lines = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", "false").text(folder)
    return lines.select(
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
        (F.col("_metadata.file_block_start") + row_in_task).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_dump_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read dump lines that an export has written into one folder per index.

    ``file_name`` is the index name with ``.json``. ``line_no`` orders the lines of an index by
    the number of their part file, then by position.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    row_in_task = F.monotonically_increasing_id() % F.lit(1 << 33)
    place = part * F.lit(1 << 40) + F.col("_metadata.file_block_start") + row_in_task
    lines = spark.read.schema("value string, index_name string").text(folder)
    return lines.select(F.concat("index_name", F.lit(".json")).alias("file_name"), place.alias("line_no"), F.col("value").alias("line"))


def union_dumps(*frames: DataFrame) -> DataFrame:
    """All rows of dumps whose columns differ, matched by name; a missing column is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def index_from_file_name(file_name) -> Column:
    """Index named after a dump file: the file name without a final ``.json``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"\.json\z", "")


def select_files(listing: DataFrame, dump_dir: str = "jsons", allow=None) -> DataFrame:
    """Names in ``dump_dir`` of a directory listing that are read as dumps.

    A dump is any name ending in ``.json`` (exact, case-sensitive), hidden and
    ``_``-prefixed names included; ``.bak`` or ``.txt`` copies are not.
    ``allow``, when given, keeps only those names.
    """
    out = listing.where((F.col("dump_dir") == dump_dir) & F.col("file_name").endswith(".json"))
    if allow is not None:
        out = out.where(F.col("file_name").isin(list(allow)))
    return out.select("file_name").distinct()


def envelope_index(lines: DataFrame) -> DataFrame:
    """Add ``_index``: the envelope's text index name.

    Null when the line is not one JSON object or ``_index`` is not a JSON
    string. Spark's reader returns any value of a string field as text, so a
    value that could have been written as a number, boolean, object or array
    is confirmed as a string by a variant parse of that line alone.
    """
    parsed = F.from_json("line", "_index string", {"allowSingleQuotes": "false"})["_index"]
    lines = lines.withColumn("_index", parsed_once(parsed))
    text = F.col("_index")
    ambiguous = text.rlike(r"^(-?[0-9].*|true|false|[\[{].*)$")
    declared = F.schema_of_variant(F.try_variant_get(F.try_parse_json("line"), "$._index", "variant"))
    is_text = F.when(ambiguous, declared == F.lit("STRING")).otherwise(F.lit(True))
    return lines.withColumn("_index", parsed_once(F.when(is_one_value(F.col("line")) & is_text, text)))


def select_indices(lines: DataFrame, pattern: str = ".*co2.*") -> DataFrame:
    """Dump lines whose envelope ``_index`` matches ``pattern`` over the whole name.

    The match is case-sensitive and anchored at both ends, like an index
    selection by regular expression.
    """
    anchored = f"^(?:{pattern})\\z"
    return (
        envelope_index(lines)
        .where(F.col("_index").rlike(anchored))
        .select("file_name", "line_no", F.col("_index").alias("index_name"))
    )
