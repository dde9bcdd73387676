"""Audits of raw dump lines and normalized readings, before and around the merge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions import measures as M
from recordfold.functions import timestamps as TS
from recordfold.operators.normalize import ACCEPTED, BLANK, measure_audit_columns, readings_from_source
from recordfold.operators.ordered import max_before
from recordfold.schemas import MEASURES, READING_VALUES

LATE_HOURS = 1


def count_per_file(classified: DataFrame) -> DataFrame:
    """Per dump file: lines, blank lines, JSON objects and lines with an object ``_source``."""
    st = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(st == BLANK).alias("n_blank"),
        F.count_if(~st.isin(BLANK, "bad_json")).alias("n_documents"),
        F.count_if(~st.isin(BLANK, "bad_json", "no_source")).alias("n_with_source"),
    )


def audit_measures(classified: DataFrame, fields=MEASURES) -> DataFrame:
    """Per measure field: present, empty, NaN, zero, unparsable and parsable values.

    One aggregation computes every count for every field; ``stack`` then turns
    the single result row into one row per field.
    """
    src = F.col("src")
    with_src = classified.where(src.isNotNull())
    kinds = ["present", "empty", "nan", "zero", "bad", "ok"]
    aggs = []
    for f in fields:
        flags = measure_audit_columns(src, f)
        aggs += [F.count_if(flags[k]).alias(f"{f}__{k}") for k in kinds]
    wide = with_src.agg(*aggs)
    args = ", ".join(f"'{f}', " + ", ".join(f"`{f}__{k}`" for k in kinds) for f in fields)
    cols = ", ".join(["field"] + [f"n_{k}" for k in kinds])
    return wide.selectExpr(f"stack({len(fields)}, {args}) as ({cols})")


def key_conflicts(normalized: DataFrame, values=READING_VALUES) -> DataFrame:
    """(key, column) pairs whose copies hold two or more distinct non-null values.

    Hashes find the columns in which a key's copies differ; only the values in those are then
    counted. ``normalized`` is read twice, so a costly one should be stored first.
    """
    def comparable(c):
        dt = normalized.schema[c].dataType.simpleString()
        col = F.col(c)
        if dt == "double":
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col.cast("string")

    def differs(c):
        value = F.when(F.col(c).isNotNull(), F.xxhash64(comparable(c)))
        return F.when(F.min(value) != F.max(value), F.lit(c))

    differing = (
        normalized.groupBy("number", "JPtime")
        .agg(F.array_compact(F.array(*[differs(c) for c in values])).alias("differing"))
        .where(F.size("differing") > 0)
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), comparable(c).alias("value")) for c in values])
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull() & F.array_contains("differing", p["column_name"]))
    return (
        normalized.join(differing, ["number", "JPtime"])
        .select("number", "JPtime", F.explode(pairs).alias("p"))
        .groupBy("number", "JPtime", "p.column_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("p.value").alias("n_values"))
    )


def time_disagreement(classified: DataFrame) -> DataFrame:
    """Accepted lines with both times whose difference (offsets dropped) is not nine hours."""
    src = F.col("src")
    both = (
        (F.col("status") == ACCEPTED)
        & src["JPtime"].isNotNull() & (src["JPtime"] != "")
        & src["utctime"].isNotNull() & (src["utctime"] != "")
    )
    rows = classified.where(both).select(
        "file_name", "line_no", *readings_from_source(src)
    )
    diff = F.timestamp_diff("MICROSECOND", F.col("utctime"), F.col("JPtime"))
    return rows.where(diff != F.lit(TS.JST_SECONDS * 1_000_000)).select(
        "file_name", "line_no", "number", "JPtime", "utctime", (diff / F.lit(1_000_000.0)).alias("diff_seconds")
    )


def late_lines(normalized: DataFrame, hours: float = LATE_HOURS, block: int = 1 << 16) -> DataFrame:
    """Rows whose JPtime is more than ``hours`` behind the latest earlier JPtime of their file."""
    blk = F.floor(F.col("line_no") / F.lit(block))
    ahead = max_before(
        normalized.select("file_name", "line_no", "number", "JPtime"), ["file_name"], ["line_no"], "JPtime", blk
    )
    late = F.timestamp_diff("MICROSECOND", F.col("JPtime"), F.col("ahead")) / F.lit(1_000_000.0)
    return ahead.withColumn("lateness_seconds", late).where(F.col("lateness_seconds") > F.lit(hours * 3600.0)).select(
        "file_name", "line_no", "number", "JPtime", "lateness_seconds"
    )


def room_key_variants(classified: DataFrame) -> DataFrame:
    """Raw spellings of room numbers that fold into one canonical key."""
    raw = F.col("src")["number"]
    counts = (
        classified.where(F.col("status") == ACCEPTED)
        .groupBy(F.upper(raw).alias("number"), raw.alias("raw_number"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    per_key = Window.partitionBy("number")
    return (
        counts.withColumn("_n", F.count(F.lit(1)).over(per_key))
        .where(F.col("_n") >= 2)
        .select("number", "raw_number", "n_lines")
    )


def temp_fallback_audit(classified: DataFrame) -> DataFrame:
    """Per room: where TEMP came from, and how often a zero TEMP was lost."""
    src = F.col("src")
    temp = M.coerce_measure(src["TEMP"])
    temperature = M.coerce_measure(src["Temperature"])
    own = temp.isNotNull() & (temp != 0.0)
    return (
        classified.where(F.col("status") == ACCEPTED)
        .groupBy(F.upper(src["number"]).alias("number"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(own).alias("n_temp"),
            F.count_if(~own & temperature.isNotNull()).alias("n_from_temperature"),
            F.count_if((temp == 0.0) & temperature.isNull()).alias("n_zero_lost"),
            F.count_if(temp.isNull() & temperature.isNull()).alias("n_none"),
        )
    )
