"""Documents of the live index: time parsing, statistics and duplicate checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.functions import timestamps as TS
from recordfold.schemas import READING_COLUMNS


def with_live_utc(live: DataFrame) -> DataFrame:
    """Add ``utc``: the live ``utctime`` as a UTC instant (offset honoured, offset-free is UTC)."""
    return live.withColumn("utc", TS.instant_utc(F.col("utctime"), 0))


def valid_live(live: DataFrame) -> DataFrame:
    """Live documents with a valid ``utctime``, with ``utc`` added."""
    return with_live_utc(live).where(F.col("utc").isNotNull())


def hourly_stats(live_utc: DataFrame) -> DataFrame:
    """Per room and UTC hour: documents, means of TEMP, RH and PPM, and the greatest PPM."""
    return live_utc.groupBy("number", F.date_trunc("hour", "utc").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("TEMP").alias("temp_mean"),
        F.avg("RH").alias("rh_mean"),
        F.avg("PPM").alias("ppm_mean"),
        F.max("PPM").alias("ppm_max"),
    )


def duplicate_readings(live_utc: DataFrame) -> DataFrame:
    """Readings (room, instant) held by two or more documents, with their sorted ids."""
    return (
        live_utc.groupBy("number", "utc")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
        .where(F.col("n_docs") >= 2)
    )


def history_before(live_utc: DataFrame, floor) -> DataFrame:
    """Per room: documents before ``floor`` and their first and last instants."""
    return (
        live_utc.where(F.col("utc") < F.lit(floor))
        .groupBy("number")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.min("utc").alias("first_utc"),
            F.max("utc").alias("last_utc"),
        )
    )


def _present(c):
    return c.isNotNull() & (c != "")


def live_as_readings(live: DataFrame) -> DataFrame:
    """Live documents as canonical readings, keeping ``doc_id``.

    The room is upper-cased; ``JPtime`` is the written Japan time with its
    offset dropped, else ``utctime`` plus nine hours; ``utctime`` is the
    written UTC time with its offset dropped. A document with an invalid time,
    or with neither time, is left out. Temperature, data and ms are null.
    """
    jp_text, utc_text = F.col("JPtime"), F.col("utctime")
    jp, utc = TS.wall_clock(jp_text), TS.wall_clock(utc_text)
    ok = (
        (_present(jp_text) | _present(utc_text))
        & ~(_present(jp_text) & jp.isNull())
        & ~(_present(utc_text) & utc.isNull())
    )
    cols = {
        "number": F.upper("number"),
        "JPtime": F.coalesce(jp, TS.utc_to_jst(utc)),
        "TEMP": F.col("TEMP"),
        "utctime": utc,
        "RH": F.col("RH"),
        "ip": F.col("ip"),
        "PPM": F.col("PPM"),
        "Temperature": F.lit(None).cast("double"),
        "data": F.lit(None).cast("string"),
        "index_name": F.col("index_name"),
        "ms": F.lit(None).cast("string"),
    }
    return live.where(ok).select(
        "doc_id", *[cols[c].alias(c) for c in READING_COLUMNS]
    )
