"""Opaque documents: exact copies, copy checks and verbatim duplicate lines.

Trip logs are copied without looking inside them. ``copied_documents`` keeps
each ``_source`` byte for byte; ``compare_documents`` groups documents of both
sides into classes of equal JSON values (key order ignored, numbers by
value) and counts each class on each side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.functions.json_text import canonical_json, member_text_column
from recordfold.functions.measures import BLANK_PATTERN
from recordfold.operators.normalize import JSON_OPTIONS, is_one_value, parsed_once
from recordfold.sources.dumps import index_from_file_name


def copied_documents(lines: DataFrame) -> DataFrame:
    """One document per dump line that is a JSON object with an object ``_source``.

    ``source`` is the exact text of ``_source`` in the line; ``index_name`` is
    the file name without ``.json``. Repeated lines give repeated documents.
    """
    source = parsed_once(member_text_column("line", "_source"))
    with_source = lines.select("file_name", "line_no", source.alias("source"))
    return with_source.where(F.col("source").startswith("{")).select(
        "file_name", "line_no", index_from_file_name(F.col("file_name")).alias("index_name"), "source"
    )


def documents_in(lines: DataFrame) -> DataFrame:
    """``index_name`` of each document that ``copied_documents`` would copy, without its text."""
    parsed = F.from_json("line", "_source map<string, string>, _corrupt_record string", JSON_OPTIONS)
    found = lines.select("file_name", "line", parsed_once(parsed).alias("parsed"))
    found = found.where(F.expr("parsed._source IS NOT NULL AND parsed._corrupt_record IS NULL") & is_one_value(F.col("line")))
    return found.select(index_from_file_name(F.col("file_name")).alias("index_name"))


def class_key(text):
    """Key of a document's class of equal JSON values.

    Text that is not valid JSON forms a class of its own exact text. The key is found once per
    row: filters that repeated it would each keep further Python workers busy in every task.
    """
    return parsed_once(F.coalesce(F.concat(F.lit("J"), canonical_json(text)), F.concat(F.lit("T"), text)))


def _classed(docs: DataFrame, side: str) -> DataFrame:
    return docs.select("index_name", class_key(F.col("source")).alias("class_key"), "source", F.lit(side).alias("side"))


def document_classes(source_docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Per index and class of equal documents: counts per side and the smallest texts."""
    both = _classed(source_docs, "source").unionByName(_classed(target_docs, "target"))
    is_src = F.col("side") == "source"
    return both.groupBy("index_name", "class_key").agg(
        F.count_if(is_src).alias("n_source"),
        F.count_if(~is_src).alias("n_target"),
        F.min("source").alias("document"),
        F.min(F.when(is_src, F.col("source"))).alias("source_document"),
    )


def compare_documents(source_docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Classes of equal documents with counts per side and a status.

    ``equal`` when both sides hold the class equally often, ``missing`` when
    the target holds fewer copies, ``extra`` when it holds more.
    """
    classes = document_classes(source_docs, target_docs)
    status = (
        F.when(F.col("n_source") == F.col("n_target"), F.lit("equal"))
        .when(F.col("n_target") < F.col("n_source"), F.lit("missing"))
        .otherwise(F.lit("extra"))
    )
    return classes.select("index_name", "document", "n_source", "n_target", status.alias("status"))


def recopy_plan(source_docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Documents to copy again, and how often, so the target matches the dumps."""
    classes = document_classes(source_docs, target_docs)
    return classes.where(F.col("n_target") < F.col("n_source")).select(
        "index_name",
        F.col("source_document").alias("source"),
        (F.col("n_source") - F.col("n_target")).alias("copies"),
    )


def target_strays(source_docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Target documents equal to no dumped document of the same index."""
    src_keys = source_docs.select("index_name", class_key(F.col("source")).alias("class_key")).distinct()
    tgt = target_docs.select("doc_id", "index_name", "source", class_key(F.col("source")).alias("class_key"))
    return tgt.join(src_keys, ["index_name", "class_key"], "left_anti").select("doc_id", "index_name", "source")


def counts_per_index(source_docs: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Documents per index in the dumps and in the target, and the difference."""
    s = source_docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_source"))
    t = target_docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("n_target"))
    j = s.join(t, "index_name", "full_outer")
    n_s = F.coalesce("n_source", F.lit(0)).cast("long")
    n_t = F.coalesce("n_target", F.lit(0)).cast("long")
    return j.select("index_name", n_s.alias("n_source"), n_t.alias("n_target"), (n_t - n_s).alias("diff"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts that occur in two or more rows, with where they first occur."""
    first = F.min(F.struct("file_name", "line_no"))
    return (
        lines.where(~F.col("line").rlike(BLANK_PATTERN))
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            first.alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "line",
            "copies",
            "files",
            F.col("_first.file_name").alias("first_file_name"),
            F.col("_first.line_no").alias("first_line_no"),
        )
    )
