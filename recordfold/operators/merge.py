"""Merge duplicate copies of a record, one column at a time.

``merge_first_non_null`` keeps one row per key; every other column
independently takes its first non-null value in arrival order, so empty text
and zero count as values and win over later copies. This is not
``dropDuplicates``, which keeps one whole row.

The plan is one shuffle on the key with a partial aggregate before it. The key
includes the reading time, so a busy room spreads over many keys and causes no
skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.schemas import READING_COLUMNS, READING_KEYS, READING_VALUES


def merge_first_non_null(df: DataFrame, keys=READING_KEYS, order_by=("file_name", "line_no"), values=None) -> DataFrame:
    """One row per ``keys``; each of ``values`` takes its first non-null value by ``order_by``.

    ``order_by`` must order the copies of one key totally (rows equal in it
    must be identical), which makes the result independent of partitioning
    and file listing order.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order_by]
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in values]
    return df.groupBy(*keys).agg(*aggs)


def merge_readings(normalized: DataFrame) -> DataFrame:
    """Consolidate normalized readings into the canonical table (columns in table order)."""
    return merge_first_non_null(normalized, READING_KEYS, ("file_name", "line_no"), READING_VALUES).select(
        *READING_COLUMNS
    )


def merge_incremental(table: DataFrame, batch: DataFrame, keys=READING_KEYS, values=READING_VALUES) -> DataFrame:
    """Apply a merged batch to an existing table: add new keys, fill nulls, never overwrite.

    Both inputs must have unique keys. A value already in ``table`` is kept;
    a null takes the batch's value. Replaying the same batch changes nothing.
    """
    keys = list(keys)
    t = table.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values])
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values])
    joined = t.join(b, keys, "full_outer")
    return joined.select(*keys, *[F.coalesce(f"_t_{c}", f"_b_{c}").alias(c) for c in values])
