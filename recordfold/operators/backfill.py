"""Gap backfill: readings after the first migration's last one and before the live feed's first.

The two bounds are global scalars computed by aggregates and used as scalar
subqueries, so the whole backfill is one plan and the range filter on
``utctime`` is pushed into the candidates' scan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Live documents before this floor are older history loaded into the same index.
LIVE_FLOOR = datetime(2023, 6, 1)

# The recent-data export starts here.
RECENT_SINCE = datetime(2023, 5, 1)


def high_watermark(table: DataFrame, column: str = "utctime") -> DataFrame:
    """One row, one column ``lo``: the latest non-null ``column`` of ``table`` (null if none)."""
    return table.agg(F.max(column).alias("lo"))


def earliest_since(frame: DataFrame, column: str, floor: datetime) -> DataFrame:
    """One row, one column ``hi``: the earliest ``column`` at or after ``floor`` (null if none)."""
    return frame.where(F.col(column) >= F.lit(floor)).agg(F.min(column).alias("hi"))


def within_open_range(frame: DataFrame, column: str, lo: Column, hi: Column) -> DataFrame:
    """Rows with ``lo < column < hi``, strict at both ends; a null bound selects nothing."""
    c = F.col(column)
    return frame.where((c > lo) & (c < hi))


def gap_backfill(candidates: DataFrame, lo: DataFrame, hi: DataFrame, column: str = "utctime") -> DataFrame:
    """Candidates strictly between the one-row bounds ``lo`` and ``hi``."""
    return within_open_range(candidates, column, lo.scalar(), hi.scalar())


def gap_summary(spark, lo: DataFrame, hi: DataFrame, gap: DataFrame) -> DataFrame:
    """One row: both bounds and the number of rows between them."""
    return spark.range(1).select(
        lo.scalar().alias("lo"),
        hi.scalar().alias("hi"),
        gap.agg(F.count(F.lit(1))).scalar().cast("long").alias("n_gap"),
    )
