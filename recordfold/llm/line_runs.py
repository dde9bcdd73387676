"""Remove runs of lines that another document, or the same one, has already had.

Every line is an id, and every line begins a suffix of its document's sequence
of ids. Prefix doubling names the first 2, 4, 8... lines of each suffix from
pairs of names of half the length; no suffix leaves its document, so this needs
no exchange. One distributed sort by name and place then gives the suffix array.
Neighbours that share a name have a common prefix of at least the wanted length
and form an interval, headed by its first copy; all others in it are later
copies. Where they overlap they add up to maximal repeated runs, so ordering
suffixes by what follows the wanted length would not change what is removed.

The sort splits an interval of any size over many tasks. Only the rows at the
borders of these tasks are compared again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordfold.llm.arrays import bound, run_names, shifted
from recordfold.session import cut_lineage


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        if text is not None and gone:
            gone = {i for run in gone for i in range(run["at"], run["to"] + 1)}
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def _later_in_interval(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted part of the suffix array, the suffixes that share their predecessor's name.

    The part's first and last suffix follow with a ``border`` number, even and odd.
    """

    def marked(rows: pa.RecordBatch, border: int | None) -> pa.RecordBatch:
        return rows.append_column("border", pa.array([border] * rows.num_rows, pa.int64()))

    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        names, places = (batch[c].to_numpy() for c in ("name", "place"))
        if last is None:
            yield marked(batch.slice(0, 1), 2 * part)
            before = names[:1], places[:1]
        else:
            before = last["name"].to_numpy(), last["place"].to_numpy()
        same_name = names == np.append(before[0], names[:-1])
        same_place = places == np.append(before[1], places[:-1])
        yield marked(batch.filter(pa.array(same_name & ~same_place)), None)
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield marked(last, 2 * part + 1)


def _later_suffixes(suffixes: DataFrame) -> DataFrame:
    """The suffixes that aren't the first of their name by ``doc_id``, ``text_key`` and ``at``."""
    # Stored, because the sort reads its input twice.
    suffixes = cut_lineage(suffixes.withColumn("place", F.xxhash64("doc_id", "text_key", "at")))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    array = suffixes.orderBy("name", "doc_id", "text_key", "at")
    later = cut_lineage(array.mapInArrow(_later_in_interval, f"{columns}, border long"))
    # Two rows per task of the sort.
    ahead = Window.orderBy("border")
    borders = later.where("border IS NOT NULL").select(
        "*", F.lag("name").over(ahead).alias("last_name"), F.lag("place").over(ahead).alias("last_place")
    )
    borders = borders.where("border % 2 = 0 AND name = last_name AND place <> last_place")
    return later.where("border IS NULL").union(borders.drop("last_name", "last_place"))


def later_copies(docs: DataFrame, lines: int, long_line: int) -> DataFrame:
    """Per document with repeated runs: ``its_id``, ``its_key`` and ``removed``, the runs to delete."""
    described = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            F.xxhash64(F.trim(line)).alias("name"), i.alias("at"), i.alias("to"), F.length(F.trim(line)).alias("size")
        ),
    )
    filled = docs.select(
        "doc_id", "text_key", bound(described, lambda all: F.filter(all, lambda x: x["size"] > 0)).alias("lines")
    )
    # Names and ends are shorter than the lines by the same number; the rest has no name.
    runs = F.zip_with(
        F.zip_with("lines", run_names(F.col("lines.name"), lines), lambda line, name: F.struct(line["at"].alias("at"), name.alias("name"))),
        shifted(F.col("lines.to"), lines - 1),
        lambda run, to: F.struct(run["name"].alias("name"), run["at"].alias("at"), to.alias("to")),
    )
    # A long line alone is a run too; its name must not meet those of longer runs.
    alone = F.transform(
        F.filter("lines", lambda line: line["size"] >= long_line),
        lambda line: F.struct(F.xxhash64(line["name"], F.lit("alone")).alias("name"), line["at"].alias("at"), line["to"].alias("to")),
    )
    suffixes = filled.select("doc_id", "text_key", F.explode(F.concat(runs, alone)).alias("run"))
    later = _later_suffixes(suffixes.select("doc_id", "text_key", "run.*").where("name IS NOT NULL"))
    return later.groupBy(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_key")).agg(
        F.collect_list(F.struct("at", "to")).alias("removed")
    )


def remove_repeated_lines(docs: DataFrame, lines: int = 2, long_line: int = 200) -> DataFrame:
    """Documents, in their own columns, without later copies of repeated line runs.

    A run counts if it has at least ``lines`` lines that aren't blank, or is a single line of at
    least ``long_line`` characters; blank lines and spaces around a line don't matter. Its first
    copy, by doc_id and place, stays; the lines of all others go. A document left without any
    line has an empty text. Null texts stay null. Rows that repeat both doc_id and text count as
    one document.
    """
    row = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    removed = later_copies(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), lines, long_line)
    out = row.join(removed, F.expr("doc_id <=> its_id AND text_key = its_key"), "left")
    text = _without_lines(F.col("row.text"), F.col("removed"))
    return out.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
