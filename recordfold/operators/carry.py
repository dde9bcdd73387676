"""Carry a value forward in arrival order across the whole input, without one task.

The legacy consolidation reused the last ``utctime`` it had seen for a row
that had none, across rooms and files. Arrival order is ``(file_name,
line_no)``. Rows are cut into fixed blocks of ``block`` lines per file, so no
task ever holds more than one block:

1. within a block, a framed window carries the last non-null value;
2. each block's own last non-null value forms a summary of one row per block;
3. a window over each file's blocks, and one over the last values of all
   files, give each block the value carried in, which fills what step 1 left null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, column: str, block: int = 1 << 20) -> DataFrame:
    """Fill nulls in ``column`` with the nearest earlier non-null value in arrival order."""
    blk = F.floor(F.col("line_no") / F.lit(block)).cast("long")
    keyed = df.withColumn("_blk", blk)
    in_block = (
        Window.partitionBy("file_name", "_blk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.withColumn("_carried", F.last(column, ignorenulls=True).over(in_block))
    summary = keyed.groupBy("file_name", "_blk").agg(
        F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("line_no"))).alias("_last")
    )
    earlier = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    in_file = summary.select("file_name", "_blk", F.last("_last", ignorenulls=True).over(earlier).alias("_own"))
    # One row per file: the only frame ordered across the whole input.
    files = summary.groupBy("file_name").agg(
        F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col("_blk"))).alias("_last")
    )
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    carry_in = in_file.join(files, "file_name").select("file_name", "_blk", F.coalesce("_own", "_before").alias("_in"))
    return (
        local.join(carry_in, ["file_name", "_blk"], "left")
        .withColumn(column, F.coalesce(F.col("_carried"), F.col("_in")))
        .drop("_blk", "_carried", "_in")
    )
