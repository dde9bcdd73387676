"""Files that each hold one JSON array of documents.

Such a file is often a single line, yet many tasks read it: each takes a part of it in pieces that
end with ``}``. What a bracket or comma means depends on all text before it, so short summaries of
the parts tell every task where in the array its part begins.
"""

import re
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordfold.operators.normalize import is_one_value, parsed_once
from recordfold.session import cut_lineage
from recordfold.sources.dumps import decoded_file_name

# Ship this module's code with its functions, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART = ["path", "part"]

_STRING_END = re.compile(r'(?:[^"\\]++|\\.)*+("?)', re.S)
_MARK = re.compile(r'"(?:[^"\\]++|\\.)*+("?)|[\[\]{},]', re.S)


def array_marks(piece: str, inside: bool, depth: int):
    """Where ``piece`` has an array's brackets and commas, each with its depth; then the state after the piece.

    ``inside`` says whether the piece begins inside a string, ``depth`` how many brackets are open there.
    """
    marks, start = [], 0
    if inside:
        end = _STRING_END.match(piece)
        inside, start = not end[1], end.end()
    for found in _MARK.finditer(piece, start) if not inside else ():
        mark = piece[found.start()]
        if mark == '"':
            inside = not found[1]
            continue
        depth += mark in "[{"
        if mark in "[,]":
            marks.append((found.start(), depth))
        depth -= mark in "]}"
    return marks, inside, depth


def _summaries(batches):
    """Per part: by how much its depth changes, and how many marks it has at each depth, counted from its start."""
    key = None
    for rows in batches:
        for path, part, value, inside in zip(rows["path"], rows["part"], rows["value"], rows["inside"]):
            if (path, part) != key:
                if key:
                    yield pd.DataFrame([(*key, depth, dict(levels))], columns=[*PART, "change", "levels"])
                key, depth, levels, within = (path, part), 0, Counter(), inside
            marks, within, depth = array_marks(value + "}", within, depth)
            levels.update(level for _, level in marks)
    if key:
        yield pd.DataFrame([(*key, depth, dict(levels))], columns=[*PART, "change", "levels"])


def _fragments(batches):
    """The text between the marks of the outer array; its first and last piece in a part may belong to a longer text."""
    key, columns = None, [*PART, "position", "text", "mark"]
    for rows in batches:
        out = []
        for path, part, value, inside, begun, first in zip(*(rows[c] for c in (*PART, "value", "inside", "depth", "first"))):
            if (path, part) != key:
                if key:
                    out.append((*key, position, "".join(held), None))
                key, held, within, depth, position = (path, part), [], inside, begun, first
            piece, start = value + "}", 0
            marks, within, depth = array_marks(piece, within, depth)
            for at, level in marks:
                if level == 1:
                    out.append((*key, position, "".join([*held, piece[start:at]]), piece[at]))
                    held, start, position = [], at + 1, position + 1
            held.append(piece[start:])
        yield pd.DataFrame(out, columns=columns)
    if key:
        yield pd.DataFrame([(*key, position, "".join(held), None)], columns=columns)


def _part_starts(pieces: DataFrame) -> DataFrame:
    """Per part of a file: the state in which it begins, and how many marks the outer array of the whole file has."""
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("path")
    quotes = F.regexp_count(F.regexp_replace("value", r"(?s)\\.", ""), F.lit('"'))
    parts = pieces.groupBy(*PART, "file_name", "size").agg(F.sum(quotes).alias("quotes"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    parts = cut_lineage(
        parts.select(
            *PART,
            "file_name",
            (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
            # An array ends without a brace, which would have been cut off its last piece.
            (F.sum("bytes").over(file) == F.col("size") + 1).alias("ends_well"),
        )
    )
    levels = pieces.select(*PART, "value").join(F.broadcast(parts.select(*PART, "inside")), PART)
    levels = levels.mapInPandas(_summaries, "path string, part long, change long, levels map<long, long>")
    states = levels.withColumn("depth", F.coalesce(F.sum("change").over(before), F.lit(0)))
    states = states.withColumn("marks", F.coalesce(F.try_element_at("levels", 1 - F.col("depth")), F.lit(0)))
    first, marks = F.coalesce(F.sum("marks").over(before), F.lit(0)), F.sum("marks").over(file)
    return cut_lineage(states.select(*PART, "depth", first.alias("first"), marks.alias("marks")).join(parts, PART))


def read_json_arrays(
    spark: SparkSession, folder: str, exclude=("test_co2.json",), pattern: str = "*.json"
) -> DataFrame:
    """One row per array element: ``file_name``, 1-based ``position`` and ``source`` (the element as JSON).

    Every file matching ``pattern`` in ``folder`` is read except names on
    ``exclude``; a file in a ``file_name=<name>`` folder takes that name.
    A large file is read in parts by many tasks. A file that is not one JSON array
    fails the whole job.
    """
    raw = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "false").text(folder, lineSep="}")
    name = F.col("file_name") if "file_name" in raw.columns else decoded_file_name(F.col("_metadata.file_name"))
    pieces = raw.select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_size").alias("size"), "value",
    )
    if exclude:
        pieces = pieces.where(~F.col("file_name").isin(list(exclude)))
    starts = _part_starts(pieces)
    fragments = pieces.select(*PART, "value").join(F.broadcast(starts.select(*PART, "inside", "depth", "first")), PART)
    fragments = fragments.mapInPandas(_fragments, "path string, part long, position long, text string, mark string")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda x: x["text"]), "")
    texts = fragments.groupBy("path", "position").agg(joined.alias("text"), F.max("mark").alias("mark"))
    texts = texts.join(F.broadcast(starts.select("path", "file_name", "marks", "ends_well").distinct()), "path")

    # Before the first mark and after the last one there is no element, nor in an empty array.
    text, mark, position, marks = (F.col(c) for c in ("text", "mark", "position", "marks"))
    blank = text.rlike(r"^[ \t\n\r]*\z")
    items = parsed_once(F.when(is_one_value(text), F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")))
    texts = texts.withColumn("items", items)
    valid = (
        F.when(position == 0, (mark == "[") & blank)
        .when(position == marks, (marks > 1) & F.col("ends_well") & text.rlike(r"^[ \t\n\r]*\}\z"))
        .otherwise((mark == F.when(position == marks - 1, "]").otherwise(",")) & (F.col("items").isNotNull() | (blank & (marks == 2))))
    )
    failed = F.raise_error(F.concat(F.lit("not one JSON array: "), F.col("file_name"))).cast("boolean")
    is_element = (position > 0) & (position < marks) & ~blank
    return texts.where(F.when(valid, is_element).otherwise(failed)).select("file_name", "position", F.col("items")[0].alias("source"))
