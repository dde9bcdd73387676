"""Bulk actions for a document store, and their delivery in chunks.

``bulk_actions`` shapes canonical readings as ``create`` actions with a sparse
JSON body. ``bulk_load`` delivers them partition by partition through a
caller's ``send(chunk)``; every action gets one status row, a failed chunk
is recorded and the load goes on. ``stage_requests`` writes request files instead.
Write the statuses of a load once and read them back: a lazy frame with side
effects would send again on every action run on it.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordfold.functions import timestamps as TS
from recordfold.schemas import READING_COLUMNS

CHUNK_SIZE = 100

# What a delivery adds to each action.
STATUS_FIELDS = [
    T.StructField("chunk_no", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def _target(target_index) -> Column:
    return target_index if isinstance(target_index, Column) else F.lit(target_index)


def sparse_document(df: DataFrame, index_column: Column) -> Column:
    """JSON body of a reading: non-null, non-NaN columns in table order.

    Times get six fraction digits and their zone (``+09:00`` for JPtime,
    ``+00:00`` for utctime); ``index_name`` is the target index.
    """
    fields = []
    for c in READING_COLUMNS:
        col = F.col(c)
        if c == "JPtime":
            col = TS.localize(col, "+09:00")
        elif c == "utctime":
            col = TS.localize(col, "+00:00")
        elif c == "index_name":
            col = index_column
        elif isinstance(df.schema[c].dataType, T.DoubleType):
            col = F.when(~F.isnan(col), col)
        fields.append(col.alias(c))
    return F.to_json(F.struct(*fields))


def bulk_actions(df: DataFrame, target_index="co2_modbus", id_cols=None) -> DataFrame:
    """One ``create`` action per reading: key, op_type, target_index and JSON source.

    ``target_index`` is a name or a column (for routing by year). With
    ``id_cols``, a stable ``doc_id`` is derived from those columns so that a
    repeated load cannot create a document twice.
    """
    target = _target(target_index)
    out = df.select(
        "number",
        "JPtime",
        F.lit("create").alias("op_type"),
        target.alias("target_index"),
        sparse_document(df, target).alias("source"),
        *([F.sha2(F.to_json(F.struct(*id_cols)), 256).alias("doc_id")] if id_cols else []),
    )
    return out


def route_by_year(jp_time: Column, before_2023: str = "2022_co2", later: str = "2023_co2") -> Column:
    """Index per Japan year: ``2022_co2`` before 2023, else ``2023_co2``."""
    return F.when(F.year(jp_time) < 2023, F.lit(before_2023)).otherwise(F.lit(later))


def bulk_lines(actions: DataFrame) -> DataFrame:
    """Newline-delimited bulk request text: an action line, then its source line."""
    meta = F.to_json(
        F.struct(
            F.struct(
                F.col("target_index").alias("_index"),
                *([F.col("doc_id").alias("_id")] if "doc_id" in actions.columns else []),
            ).alias("create")
        )
    )
    return actions.select(F.concat_ws("\n", meta, F.col("source")).alias("value"))


def with_ids(actions: DataFrame) -> DataFrame:
    """Actions with a ``doc_id``; one is derived from index, key and document where it is missing.

    An action that is sent twice then creates one document.
    """
    key = [c for c in ("target_index", "number", "JPtime", "action_no", "source") if c in actions.columns]
    derived = F.sha2(F.to_json(F.struct(*key)), 256)
    given = F.col("doc_id") if "doc_id" in actions.columns else F.lit(None).cast("string")
    return actions.withColumn("doc_id", F.coalesce(given, derived))


def bulk_load(actions: DataFrame, send: Callable, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Deliver actions in chunks of ``chunk_size`` and return each with its status.

    ``send(chunk)`` receives a list of dicts with the actions' columns, ``doc_id``
    included, and returns one dict per action with ``status`` and optionally
    ``doc_id`` and ``error``. An exception fails the whole chunk: each of its actions
    gets status 0 and the error text, and the next chunk is sent. The result has all
    columns of the actions, so a failed one can be traced and sent again.
    """
    actions = with_ids(actions)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in actions.schema), *STATUS_FIELDS])

    def deliver_chunk(rows: list[dict], chunk_no: int) -> pd.DataFrame:
        try:
            results = send(rows)
            if len(results) != len(rows):
                raise RuntimeError(f"send returned {len(results)} results for {len(rows)} actions")
        except Exception as exc:
            results = [{"status": 0, "error": f"{type(exc).__name__}: {exc}"}] * len(rows)
        out = []
        for row, result in zip(rows, results):
            status = int(result.get("status", 0))
            told = {"chunk_no": chunk_no, "ok": 200 <= status < 300, "status": status, "error": result.get("error")}
            out.append({**row, **told, "doc_id": result.get("doc_id") or row["doc_id"]})
        return pd.DataFrame(out, columns=schema.names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending, chunk_no = [], 0
        for pdf in batches:
            for row in pdf.to_dict("records"):
                pending.append(row)
                if len(pending) == chunk_size:
                    yield deliver_chunk(pending, chunk_no)
                    pending, chunk_no = [], chunk_no + 1
        if pending:
            yield deliver_chunk(pending, chunk_no)

    return actions.mapInPandas(run, schema)


def stage_requests(actions: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write actions as bulk request text below ``path`` and return each with its chunk.

    Nothing has answered yet, so ``ok`` and ``status`` are null. Spark's writer stages the files, so
    ``path`` may be in any store that it reaches, and only complete output counts. Each action takes
    two lines: what to create, with its id, and the document. ``chunk_no`` numbers chunks of
    ``CHUNK_SIZE`` actions within a part.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    actions = with_ids(actions)
    bulk_lines(actions).write.mode(mode).text(path)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATUS_FIELDS[1:]]
    return actions.select("*", F.floor(place / CHUNK_SIZE).alias("chunk_no"), *nothing)
