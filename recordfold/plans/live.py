"""Live-index jobs: hourly statistics, duplicates, history and dump exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import live as L
from recordfold.operators.backfill import LIVE_FLOOR, RECENT_SINCE
from recordfold.sinks.files import dump_envelopes
from recordfold.sources.tables import read_table

# Fields of a live document written into an exported dump line, in order.
EXPORT_FIELDS = ["number", "JPtime", "utctime", "TEMP", "RH", "PPM", "ip", "index_name"]


def live_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "co2_live")


def live_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics per room from the live index."""
    return L.hourly_stats(L.valid_live(live_documents(spark, folder)))


def live_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than once in the live index under different ids."""
    return L.duplicate_readings(L.valid_live(live_documents(spark, folder)))


def live_history_by_room(spark: SparkSession, folder: str, floor=LIVE_FLOOR) -> DataFrame:
    """Per room, the older history held in the live index before ``floor``."""
    return L.history_before(L.valid_live(live_documents(spark, folder)), floor)


def export_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every live document as a dump envelope line, with its index and id."""
    return dump_envelopes(live_documents(spark, folder), EXPORT_FIELDS)


def export_recent_dump(spark: SparkSession, folder: str, since=RECENT_SINCE) -> DataFrame:
    """Live documents with utctime at or after ``since`` as dump envelope lines."""
    recent = L.valid_live(live_documents(spark, folder)).where(F.col("utc") >= F.lit(since))
    return dump_envelopes(recent, EXPORT_FIELDS)


# DuckDB statements over a view named co2_live. The CTE parses utctime in the
# accepted layouts, checks every field by round trip, and applies the offset.
LIVE_UTC_CTE = r"""
WITH p AS (
  SELECT *, regexp_extract(utctime,
    '^(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?(Z|[+-]\d\d:?[0-5]\d)?$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'o']) AS m
  FROM co2_live),
q AS (
  SELECT *, try(make_timestamp(m.y::BIGINT, m.mo::BIGINT, m.d::BIGINT, m.h::BIGINT, m.mi::BIGINT, m.s::BIGINT)) AS w,
         CASE WHEN m.f = '' THEN 0 ELSE rpad(substr(m.f, 2), 6, '0')::BIGINT END AS micros,
         CASE WHEN m.o IN ('', 'Z') THEN 0
              ELSE (CASE WHEN left(m.o, 1) = '-' THEN -1 ELSE 1 END)
                   * (substr(replace(m.o, ':', ''), 2, 2)::BIGINT * 3600 + substr(replace(m.o, ':', ''), 4, 2)::BIGINT * 60)
         END AS off
  FROM p WHERE m.y <> ''),
v AS (
  SELECT *, w + to_microseconds(micros) - to_seconds(off) AS utc FROM q
  WHERE w IS NOT NULL AND year(w) = m.y::BIGINT AND month(w) = m.mo::BIGINT AND day(w) = m.d::BIGINT
    AND hour(w) = m.h::BIGINT AND minute(w) = m.mi::BIGINT AND second(w) = m.s::BIGINT)
"""

LIVE_HOURLY_STATS_SQL = LIVE_UTC_CTE + """
SELECT number, date_trunc('hour', utc) AS hour_start, count(*) AS n_docs, avg(TEMP) AS temp_mean,
       avg(RH) AS rh_mean, avg(PPM) AS ppm_mean, max(PPM) AS ppm_max
FROM v GROUP BY 1, 2
"""

LIVE_DUPLICATE_READINGS_SQL = LIVE_UTC_CTE + """
SELECT number, utc, count(*) AS n_docs, list_sort(list(doc_id)) AS doc_ids
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

LIVE_HISTORY_BY_ROOM_SQL = LIVE_UTC_CTE + """
SELECT number, count(*) AS n_docs, min(utc) AS first_utc, max(utc) AS last_utc
FROM v WHERE utc < TIMESTAMP '2023-06-01 00:00:00' GROUP BY 1
"""

LIVE_DEDUPE_SQL = LIVE_UTC_CTE + """
SELECT min(doc_id) AS doc_id, number, utc FROM v GROUP BY number, utc
"""
