"""Backfill, reconciliation and loading jobs between the dumps, the first migration and the live index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import backfill as B
from recordfold.operators.bulk import settled_deliveries
from recordfold.operators.live import live_as_readings, valid_live
from recordfold.operators.merge import merge_first_non_null, merge_incremental, merge_readings
from recordfold.operators.reports import hourly_series
from recordfold.plans.consolidation import consolidated_readings, normalized_readings
from recordfold.schemas import READING_COLUMNS, READING_KEYS, READING_VALUES
from recordfold.session import cut_lineage, new_work_dir
from recordfold.sinks.bulk import bulk_actions, route_by_year, stage_requests
from recordfold.sources.tables import read_table


def migrated(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "co2_migrated")


def live(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "co2_live")


def gap_candidates(spark: SparkSession, folder: str, since=B.RECENT_SINCE) -> DataFrame:
    """Consolidated readings built only from rows with utctime at or after ``since``."""
    rows = normalized_readings(spark, folder).where(F.col("utctime") >= F.lit(since))
    return merge_readings(rows)


def bounds(spark: SparkSession, folder: str):
    """``(lo, hi)`` one-row frames: the migration's last utctime and the live feed's first."""
    lo = B.high_watermark(migrated(spark, folder), "utctime")
    hi = B.earliest_since(valid_live(live(spark, folder)), "utc", B.LIVE_FLOOR)
    return lo, hi


def backfill_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly between the end of the first migration and the start of the live feed."""
    lo, hi = bounds(spark, folder)
    return B.gap_backfill(gap_candidates(spark, folder), lo, hi, "utctime")


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the backfill bounds and how many readings lie between them."""
    lo, hi = bounds(spark, folder)
    gap = B.gap_backfill(gap_candidates(spark, folder), lo, hi, "utctime")
    return B.gap_summary(spark, lo, hi, gap)


def load_readings(spark: SparkSession, folder: str, target_index: str = "co2_modbus") -> DataFrame:
    """The first migration's table as create actions for the live index."""
    return bulk_actions(migrated(spark, folder), target_index)


def backfill_actions(spark: SparkSession, folder: str, target_index: str = "co2_modbus") -> DataFrame:
    """The backfill gap as create actions for the live index."""
    return bulk_actions(backfill_gap(spark, folder), target_index)


def backfill_delivery_statuses(
    spark: SparkSession, folder: str, target_index: str = "co2_modbus", out: str | None = None
) -> DataFrame:
    """How the delivery of each reading in the backfill gap ended, by the target's answers.

    Below ``out`` are the requests in chunks of 100, each action's status with its document, and as
    ``dead_letters`` those that weren't created.
    """
    out = out or new_work_dir(spark, "backfill-delivery")
    actions = cut_lineage(backfill_actions(spark, folder, target_index))
    stage_requests(actions, f"{out}/requests")
    answers = read_table(spark, folder, "backfill_responses")
    settled_deliveries(actions, answers, READING_KEYS).write.parquet(f"{out}/statuses")
    statuses = spark.read.parquet(f"{out}/statuses")
    statuses.where("outcome <> 'created'").write.parquet(f"{out}/dead_letters")
    return statuses.drop("op_type", "source")


def route_readings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated readings as create actions into per-year indices by Japan year."""
    return bulk_actions(consolidated_readings(spark, folder), route_by_year(F.col("JPtime")))


def merge_incremental_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The first migration's table with the consolidated dumps applied: new keys added, nulls filled."""
    return merge_incremental(migrated(spark, folder), consolidated_readings(spark, folder)).select(*READING_COLUMNS)


def migration_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated dumps against the first migration's table, key by key."""
    table = migrated(spark, folder)
    last = table.agg(F.max("JPtime")).scalar()
    dumps = consolidated_readings(spark, folder).where(F.col("JPtime") <= last)
    l = dumps.select(*READING_KEYS, *[F.col(c).alias(f"_l_{c}") for c in READING_VALUES], F.lit(True).alias("_l"))
    r = table.select(*READING_KEYS, *[F.col(c).alias(f"_r_{c}") for c in READING_VALUES], F.lit(True).alias("_r"))
    j = l.join(r, READING_KEYS, "full_outer")
    differs = [F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in READING_VALUES]
    diff = F.filter(F.array(*differs), lambda x: x.isNotNull())
    status = (
        F.when(F.col("_r").isNull(), F.lit("dumps_only"))
        .when(F.col("_l").isNull(), F.lit("table_only"))
        .when(F.size(diff) == 0, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        *READING_KEYS,
        status.alias("status"),
        F.when(status == "different", diff).otherwise(empty).alias("diff_columns"),
    )


def missing_from_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Readings up to the migration's high-water mark whose key the migration never carried."""
    table = migrated(spark, folder)
    mark = table.agg(F.max("utctime")).scalar()
    older = consolidated_readings(spark, folder).where(F.col("utctime").isNotNull() & (F.col("utctime") <= mark))
    return older.join(table.select(*READING_KEYS), READING_KEYS, "left_anti").select(*READING_COLUMNS)


def unified_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per room and Japan time across the migration, the backfilled gap and the live index.

    Sources rank migrated, then gap, then live (by doc_id); each column takes
    the first non-null value in that order, and ``source_name`` names the
    source of the first row holding the key.
    """
    null_id = F.lit(None).cast("string")
    parts = [
        migrated(spark, folder).select(*READING_COLUMNS, F.lit(0).alias("_rank"), null_id.alias("_doc"), F.lit("migrated").alias("source_name")),
        backfill_gap(spark, folder).select(*READING_COLUMNS, F.lit(1).alias("_rank"), null_id.alias("_doc"), F.lit("gap").alias("source_name")),
        live_as_readings(live(spark, folder)).select(
            *READING_COLUMNS, F.lit(2).alias("_rank"), F.col("doc_id").alias("_doc"), F.lit("live").alias("source_name")
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    merged = merge_first_non_null(union, READING_KEYS, ("_rank", "_doc"), [*READING_VALUES, "source_name"])
    return merged.select(*READING_COLUMNS, "source_name")


def hourly_room_series(spark: SparkSession, folder: str) -> DataFrame:
    """TEMP, RH and PPM of each room at every full hour of Japan time, from all sources together."""
    return hourly_series(unified_timeline(spark, folder))


def _gap_sql(select: str) -> str:
    """DuckDB statement with CTEs ``lo``, ``hi`` and ``gap`` of the backfill."""
    from recordfold.plans.consolidation import CO2_LINES_SQL, merged_sql
    from recordfold.plans.live import LIVE_UTC_CTE

    live_ctes = LIVE_UTC_CTE.strip()[len("WITH") :]
    return (
        CO2_LINES_SQL
        + ", recent AS (SELECT * FROM n WHERE utctime >= TIMESTAMP '2023-05-01 00:00:00'),\n"
        + "cand AS (" + merged_sql("recent") + "),\n"
        + live_ctes
        + ", lo AS (SELECT max(utctime) AS lo FROM co2_migrated),"
        " hi AS (SELECT min(utc) AS hi FROM v WHERE utc >= TIMESTAMP '2023-06-01 00:00:00'),"
        " gap AS (SELECT cand.* FROM cand, lo, hi WHERE cand.utctime > lo.lo AND cand.utctime < hi.hi)\n"
        + select
    )


BACKFILL_GAP_SQL = _gap_sql("SELECT * FROM gap")

GAP_SUMMARY_SQL = _gap_sql("SELECT (SELECT lo FROM lo) AS lo, (SELECT hi FROM hi) AS hi, (SELECT count(*) FROM gap) AS n_gap")

def _readings_sql(select: str) -> str:
    from recordfold.plans.consolidation import CO2_LINES_SQL, merged_sql

    return CO2_LINES_SQL + ", r AS (" + merged_sql() + ")\n" + select


MISSING_FROM_MIGRATION_SQL = _readings_sql(
    "SELECT r.* FROM r WHERE r.utctime IS NOT NULL AND r.utctime <= (SELECT max(utctime) FROM co2_migrated)"
    " AND NOT EXISTS (SELECT 1 FROM co2_migrated m WHERE m.number = r.number AND m.JPtime = r.JPtime)"
)

MERGE_INCREMENTAL_DUMPS_SQL = _readings_sql(
    "SELECT coalesce(t.number, r.number) AS number, coalesce(t.JPtime, r.JPtime) AS JPtime, "
    + ", ".join(f"coalesce(t.{c}, r.{c}) AS {c}" for c in ["TEMP", "utctime", "RH", "ip", "PPM", "Temperature", "data", "index_name", "ms"])
    + " FROM co2_migrated t FULL JOIN r ON t.number = r.number AND t.JPtime = r.JPtime"
)

MIGRATION_RECONCILE_SQL = _readings_sql(
    ", lhs AS (SELECT * FROM r WHERE JPtime <= (SELECT max(JPtime) FROM co2_migrated)),"
    " j AS (SELECT coalesce(lhs.number, t.number) AS number, coalesce(lhs.JPtime, t.JPtime) AS JPtime,"
    " lhs.number IS NOT NULL AS in_l, t.number IS NOT NULL AS in_t, list_filter(["
    + ", ".join(
        f"CASE WHEN lhs.{c} IS DISTINCT FROM t.{c} THEN '{c}' END"
        for c in ["TEMP", "utctime", "RH", "ip", "PPM", "Temperature", "data", "index_name", "ms"]
    )
    + "], lambda x: x IS NOT NULL) AS diff FROM lhs FULL JOIN co2_migrated t ON lhs.number = t.number AND lhs.JPtime = t.JPtime)"
    " SELECT number, JPtime, CASE WHEN NOT in_t THEN 'dumps_only' WHEN NOT in_l THEN 'table_only'"
    " WHEN len(diff) = 0 THEN 'equal' ELSE 'different' END AS status,"
    " CASE WHEN in_l AND in_t AND len(diff) > 0 THEN diff ELSE []::VARCHAR[] END AS diff_columns FROM j"
).replace(")\n, lhs AS", "),\nlhs AS")


def _unified_sql() -> str:
    from recordfold.plans.consolidation import _parts_sql, _wall_sql

    cols = ["TEMP", "utctime", "RH", "ip", "PPM", "Temperature", "data", "index_name", "ms"]

    def present(c):
        return f"coalesce({c}, '') <> ''"

    return _gap_sql("").rstrip("\n") + (
        ",\nlv AS (SELECT doc_id, number AS live_number, JPtime AS jp_text, utctime AS utc_text, TEMP AS l_temp, RH AS l_rh,"
        " PPM AS l_ppm, ip AS l_ip, index_name AS l_index, "
        + _parts_sql("JPtime", "m_ljp") + ", " + _parts_sql("utctime", "m_lutc") + " FROM co2_live),\n"
        "lw AS (SELECT *, " + _wall_sql("m_ljp") + " AS w_jp, " + _wall_sql("m_lutc") + " AS w_utc FROM lv),\n"
        "u AS (SELECT number, JPtime, " + ", ".join(cols) + ", 0 AS rk, CAST(NULL AS VARCHAR) AS doc, 'migrated' AS src FROM co2_migrated"
        " UNION ALL SELECT number, JPtime, " + ", ".join(cols) + ", 1, NULL, 'gap' FROM gap"
        " UNION ALL SELECT upper(live_number), coalesce(w_jp, w_utc + INTERVAL 9 HOUR), l_temp, w_utc, l_rh, l_ip, l_ppm,"
        " CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), l_index, CAST(NULL AS VARCHAR), 2, doc_id, 'live' FROM lw"
        f" WHERE ({present('jp_text')} OR {present('utc_text')})"
        f" AND NOT ({present('jp_text')} AND w_jp IS NULL) AND NOT ({present('utc_text')} AND w_utc IS NULL))\n"
        "SELECT number, JPtime, "
        + ", ".join(f"first({c} ORDER BY rk, doc) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in cols)
        + ", first(src ORDER BY rk, doc) AS source_name FROM u GROUP BY number, JPtime"
    )


UNIFIED_TIMELINE_SQL = _unified_sql()
