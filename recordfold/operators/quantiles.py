"""Exact per-group medians without gathering a group into one task.

Spark's exact ``median`` merges every value of a group into one buffer, so a
group holding a third of the data would sit in one task. Here:

1. equal values of a group are counted, and the counts added up per bucket of
   similar values, both with a partial aggregate first;
2. a running count over a group's few buckets finds those with the middle ranks;
3. a running count inside these buckets finds the exact middle values.

Every shuffle of values has the value or its bucket in its key, so a busy group
spreads over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group, value: str, name: str = "median", accuracy: int = 100) -> DataFrame:
    """One row per ``group``: the exact median of non-null ``value`` (mean of the middle two).

    Values of one bucket differ by a factor of about ``1 + 1 / accuracy`` at most; this decides
    only how finely the work is spread.
    """
    group = list(group)
    v = F.col("_v")
    bucket = (F.signum(v) * F.floor(F.log1p(F.abs(v)) * accuracy)).cast("long")
    values = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    values = values.groupBy(*group, bucket.alias("_bucket"), "_v").agg(F.count(F.lit(1)).alias("_c"))
    buckets = values.groupBy(*group, "_bucket").agg(F.sum("_c").alias("_c"))
    every = Window.partitionBy(*group)
    up_to_here = every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(
        *group, "_bucket", "_c", F.sum("_c").over(every).alias("_n"), F.sum("_c").over(up_to_here).alias("_last")
    )
    # Middle ranks, 1-based: equal for an odd count.
    k1, k2 = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    before = F.col("_last") - F.col("_c")
    middle = buckets.where((before < k2) & (F.col("_last") >= k1)).select(*group, "_bucket", "_n", before.alias("_before"))
    inside = Window.partitionBy(*group, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.join(middle, [*group, "_bucket"]).withColumn("_last", F.col("_before") + F.sum("_c").over(inside))

    def at(rank):
        return F.max(F.when((before < rank) & (rank <= F.col("_last")), v))

    return ranked.groupBy(*group).agg(((at(k1) + at(k2)) / 2).alias(name))
