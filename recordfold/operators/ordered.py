"""Order-dependent values computed in blocks, so a hot group never sits in one task.

A plain window ``partitionBy(room).orderBy(time)`` sends all of a room's rows
to one task; a room holding a third of the data would stall the job. Here
rows are cut into blocks (for example one hour of one room): a window works
within each block, and a small summary of one row per block carries the value
in from earlier blocks. ``block`` must grow with the order within a group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, group, order: str, block: Column, name: str = "prev") -> DataFrame:
    """Add ``name``: the previous ``order`` value within ``group`` (null for the first row).

    ``order`` values must be unique within a group.
    """
    group = list(group)
    keyed = df.withColumn("_blk", block)
    in_block = Window.partitionBy(*group, "_blk").orderBy(order)
    local = keyed.withColumn("_lag", F.lag(order).over(in_block))
    summary = keyed.groupBy(*group, "_blk").agg(F.max(order).alias("_blk_max"))
    blocks = Window.partitionBy(*group).orderBy("_blk")
    carry = summary.select(*group, "_blk", F.lag("_blk_max").over(blocks).alias("_in"))
    return (
        local.join(carry, [*group, "_blk"], "left")
        .withColumn(name, F.coalesce("_lag", "_in"))
        .drop("_blk", "_lag", "_in")
    )


def max_before(df: DataFrame, group, order, value: str, block: Column, name: str = "ahead") -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of ``group`` by ``order``."""
    group, order = list(group), list(order)
    keyed = df.withColumn("_blk", block)
    in_block = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value).over(in_block))
    summary = keyed.groupBy(*group, "_blk").agg(F.max(value).alias("_blk_max"))
    blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_blk", F.max("_blk_max").over(blocks).alias("_in"))
    return (
        local.join(carry, [*group, "_blk"], "left")
        .withColumn(name, F.greatest("_local", "_in"))
        .drop("_blk", "_local", "_in")
    )
