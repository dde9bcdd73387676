"""Report and audit jobs over the CO2 dumps of a project folder."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators import audit, reports
from recordfold.operators.normalize import classify_lines
from recordfold.plans.consolidation import co2_lines, consolidated_readings, normalized_readings
from recordfold.session import cut_lineage


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return classify_lines(co2_lines(spark, folder))


def room_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily climate statistics per room from the consolidated readings."""
    return reports.room_daily_stats(consolidated_readings(spark, folder))


def ppm_exceedance_hours(spark: SparkSession, folder: str, limit: float = reports.PPM_LIMIT) -> DataFrame:
    """Room hours in which CO2 went above ``limit`` ppm."""
    return reports.ppm_exceedance_hours(consolidated_readings(spark, folder), limit)


def reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Room and time of every consolidated reading, materialised once for multi-pass reports."""
    return cut_lineage(consolidated_readings(spark, folder).select("number", "JPtime"))


def room_coverage_gaps(spark: SparkSession, folder: str, hours: float = reports.GAP_HOURS) -> DataFrame:
    """Periods longer than ``hours`` in which a room sent no reading."""
    return reports.coverage_gaps(reading_times(spark, folder), hours)


def reading_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """How often each room reports: count, span and median interval."""
    return reports.reading_cadence(reading_times(spark, folder))


def room_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and Japan day, readings received against the room's usual cadence."""
    return reports.daily_completeness(reading_times(spark, folder))


def file_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings per dump file and Japan month, with distinct keys and rooms."""
    return reports.file_monthly_volume(normalized_readings(spark, folder))


def busiest_rooms(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The rooms with the most consolidated readings and their share."""
    return reports.busiest_rooms(consolidated_readings(spark, folder), top)


def latest_reading_per_room(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent consolidated reading of each room."""
    return reports.latest_reading_per_room(consolidated_readings(spark, folder))


def daily_top_ppm_rooms(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Each Japan day's rooms with the highest mean CO2 concentration."""
    return reports.daily_top_ppm_rooms(consolidated_readings(spark, folder), top)


def room_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Device addresses seen per room over time."""
    return reports.room_addresses(consolidated_readings(spark, folder))


def approx_ppm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of CO2 per room."""
    return reports.approx_ppm_quantiles(consolidated_readings(spark, folder))


def approx_rooms_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct rooms reporting each Japan day."""
    return reports.approx_rooms_per_day(normalized_readings(spark, folder))


def approx_keys_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct readings each dump file holds."""
    return reports.approx_keys_per_file(normalized_readings(spark, folder))


def ppm_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each reading's CO2 level is for its room and hour of day."""
    # Profiles and scores both read the values; the dumps are parsed once.
    return reports.ppm_anomaly_scores(cut_lineage(consolidated_readings(spark, folder).select("number", "JPtime", "PPM")))


def count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, documents and documents with a source per dump file."""
    return audit.count_per_file(classified_lines(spark, folder))


def audit_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty, NaN, zero and unparsable measure values before coercion."""
    return audit.audit_measures(classified_lines(spark, folder))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose copies disagree on a value, per column."""
    return audit.key_conflicts(cut_lineage(normalized_readings(spark, folder)))


def time_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines whose Japan and UTC times are not nine hours apart."""
    return audit.time_disagreement(classified_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str, hours: float = audit.LATE_HOURS) -> DataFrame:
    """Readings that arrive out of time order within their dump file by more than ``hours``."""
    rows = cut_lineage(normalized_readings(spark, folder).select("file_name", "line_no", "number", "JPtime"))
    return audit.late_lines(rows, hours)


def room_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of room numbers that fold into one room key."""
    return audit.room_key_variants(classified_lines(spark, folder))


def temp_fallback_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where each room's TEMP came from, and how often a zero TEMP was lost."""
    return audit.temp_fallback_audit(classified_lines(spark, folder))


# DuckDB statement over a view named co2_hits.
COUNT_PER_FILE_SQL = r"""
SELECT file_name, count(*) AS n_lines,
       count_if(regexp_full_match(line, '[ \t\n\r\f\v]*')) AS n_blank,
       count_if(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END) AS n_documents,
       count_if(CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                     THEN json_type(line, '$._source') = 'OBJECT' END) AS n_with_source
FROM co2_hits GROUP BY file_name
"""


def _over_readings(select: str) -> str:
    """DuckDB statement with CTE ``r`` holding the consolidated readings."""
    from recordfold.plans.consolidation import CO2_LINES_SQL, merged_sql

    return CO2_LINES_SQL + ", r AS (" + merged_sql() + ")\n" + select


def _over_normalized(select: str) -> str:
    from recordfold.plans.consolidation import CO2_LINES_SQL

    return CO2_LINES_SQL + select


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


ROOM_DAILY_STATS_SQL = _over_readings(
    "SELECT number, CAST(JPtime AS DATE) AS day, count(*) AS n_readings, "
    + ", ".join(
        f"avg({_finite(c)}) AS {p}_mean, min({_finite(c)}) AS {p}_min, max({_finite(c)}) AS {p}_max"
        for c, p in (("TEMP", "temp"), ("RH", "rh"), ("PPM", "ppm"))
    )
    + " FROM r GROUP BY 1, 2"
)

PPM_EXCEEDANCE_HOURS_SQL = _over_readings(
    "SELECT number, date_trunc('hour', JPtime) AS hour_start, count_if(PPM > 1000) AS n_over,"
    " count(*) AS n_readings, max(PPM) AS ppm_max FROM r WHERE isfinite(PPM) GROUP BY 1, 2 HAVING count_if(PPM > 1000) > 0"
)

ROOM_COVERAGE_GAPS_SQL = _over_readings(
    ", g AS (SELECT number, lag(JPtime) OVER (PARTITION BY number ORDER BY JPtime) AS gap_start, JPtime AS gap_end FROM r)"
    " SELECT number, gap_start, gap_end, epoch_us(gap_end) / 1e6 - epoch_us(gap_start) / 1e6 AS gap_seconds FROM g"
    " WHERE epoch_us(gap_end) - epoch_us(gap_start) > CAST(21600000000 AS BIGINT)"
).replace(")\n, g AS", "),\ng AS")

READING_CADENCE_SQL = _over_readings(
    ", g AS (SELECT number, (epoch_us(JPtime) - epoch_us(lag(JPtime) OVER (PARTITION BY number ORDER BY JPtime))) / 1e6 AS iv FROM r)"
    " SELECT a.number, a.n_readings, a.first_time, a.last_time, b.median_seconds FROM"
    " (SELECT number, count(*) AS n_readings, min(JPtime) AS first_time, max(JPtime) AS last_time FROM r GROUP BY 1) a"
    " LEFT JOIN (SELECT number, median(iv) AS median_seconds FROM g WHERE iv IS NOT NULL GROUP BY 1) b ON a.number = b.number"
).replace(")\n, g AS", "),\ng AS")

FILE_MONTHLY_VOLUME_SQL = _over_normalized(
    "SELECT file_name, CAST(date_trunc('month', JPtime) AS DATE) AS month, count(*) AS n_rows,"
    " count(DISTINCT (number, JPtime)) AS n_keys, count(DISTINCT number) AS n_rooms FROM n GROUP BY 1, 2"
)

BUSIEST_ROOMS_SQL = _over_readings(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, number) AS INTEGER) AS rank, number,"
    " count(*) AS n_readings, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY number"
    " QUALIFY row_number() OVER (ORDER BY count(*) DESC, number) <= 10"
)

LATEST_READING_PER_ROOM_SQL = _over_readings(
    "SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY number ORDER BY JPtime DESC) = 1"
)

DAILY_TOP_PPM_ROOMS_SQL = _over_readings(
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY mean_ppm DESC, number) AS INTEGER) AS rank,"
    " number, mean_ppm FROM (SELECT CAST(JPtime AS DATE) AS day, number, avg(PPM) AS mean_ppm FROM r"
    " WHERE isfinite(PPM) GROUP BY 1, 2) QUALIFY row_number() OVER (PARTITION BY day ORDER BY mean_ppm DESC, number) <= 3"
)

ROOM_ADDRESSES_SQL = _over_readings(
    "SELECT number, ip, count(*) AS n_readings, min(JPtime) AS first_seen, max(JPtime) AS last_seen FROM r"
    " WHERE ip IS NOT NULL AND ip <> '' GROUP BY 1, 2"
)

KEY_CONFLICTS_SQL = _over_normalized(
    ", v AS (SELECT number, JPtime, column_name, value FROM (SELECT number, JPtime, "
    "CAST(CASE WHEN TEMP = 0 THEN 0.0 ELSE TEMP END AS VARCHAR) AS TEMP, CAST(utctime AS VARCHAR) AS utctime,"
    " CAST(CASE WHEN RH = 0 THEN 0.0 ELSE RH END AS VARCHAR) AS RH, ip,"
    " CAST(CASE WHEN PPM = 0 THEN 0.0 ELSE PPM END AS VARCHAR) AS PPM,"
    " CAST(CASE WHEN Temperature = 0 THEN 0.0 ELSE Temperature END AS VARCHAR) AS Temperature, data, index_name, ms FROM n)"
    " UNPIVOT (value FOR column_name IN (TEMP, utctime, RH, ip, PPM, Temperature, data, index_name, ms)))"
    " SELECT number, JPtime, column_name, count(*) AS n_rows, count(DISTINCT value) AS n_values FROM v"
    " GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2"
).replace(")\n, v AS", "),\nv AS")

LATE_LINES_SQL = _over_normalized(
    ", a AS (SELECT file_name, line_no, number, JPtime, max(JPtime) OVER (PARTITION BY file_name ORDER BY line_no"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM n)"
    " SELECT file_name, line_no, number, JPtime, (epoch_us(ahead) - epoch_us(JPtime)) / 1e6 AS lateness_seconds FROM a"
    " WHERE epoch_us(ahead) - epoch_us(JPtime) > CAST(3600000000 AS BIGINT)"
).replace(")\n, a AS", "),\na AS")


def _over_lines(select: str) -> str:
    """DuckDB statement with CTE ``c`` holding every classified line and its raw fields."""
    from recordfold.plans.consolidation import CO2_LINES_SQL

    return CO2_LINES_SQL + select


def _num(c: str) -> str:
    from recordfold.plans.consolidation import _num_sql

    return _num_sql(c)


TIME_DISAGREEMENT_SQL = _over_lines(
    "SELECT file_name, line_no, upper(raw_number) AS number, wall_jp AS JPtime, wall_utc AS utctime,"
    " (epoch_us(wall_jp) - epoch_us(wall_utc)) / 1e6 AS diff_seconds FROM c"
    " WHERE status = 'accepted' AND coalesce(raw_JPtime, '') <> '' AND coalesce(raw_utctime, '') <> ''"
    " AND epoch_us(wall_jp) - epoch_us(wall_utc) <> CAST(32400000000 AS BIGINT)"
)

ROOM_KEY_VARIANTS_SQL = _over_lines(
    ", k AS (SELECT upper(raw_number) AS number, raw_number, count(*) AS n_lines FROM c"
    " WHERE status = 'accepted' GROUP BY 1, 2)"
    " SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY number) >= 2"
).replace(")\n, k AS", "),\nk AS")

TEMP_FALLBACK_AUDIT_SQL = _over_lines(
    ", x AS (SELECT upper(raw_number) AS number, " + _num("raw_TEMP") + " AS t, " + _num("raw_Temperature") + " AS u"
    " FROM c WHERE status = 'accepted')"
    " SELECT number, count(*) AS n_rows, count_if(t IS NOT NULL AND t <> 0) AS n_temp,"
    " count_if(NOT coalesce(t <> 0, false) AND u IS NOT NULL) AS n_from_temperature,"
    " count_if(coalesce(t = 0, false) AND u IS NULL) AS n_zero_lost, count_if(t IS NULL AND u IS NULL) AS n_none FROM x GROUP BY 1"
).replace(")\n, x AS", "),\nx AS")

AUDIT_MEASURES_SQL = _over_lines(
    " UNION ALL ".join(
        f"SELECT '{f}' AS field, count_if(raw_{f} IS NOT NULL) AS n_present,"
        f" count_if(regexp_full_match(raw_{f}, '[ \\t\\n\\r\\f\\v]*')) AS n_empty,"
        f" count_if(regexp_full_match(raw_{f}, '(?i)[ \\t\\n\\r\\f\\v]*nan[ \\t\\n\\r\\f\\v]*')) AS n_nan,"
        f" count_if(coalesce({_num('raw_' + f)} = 0, false)) AS n_zero,"
        f" count_if(raw_{f} IS NOT NULL AND NOT regexp_full_match(raw_{f}, '[ \\t\\n\\r\\f\\v]*')"
        f" AND NOT regexp_full_match(raw_{f}, '(?i)[ \\t\\n\\r\\f\\v]*nan[ \\t\\n\\r\\f\\v]*') AND {_num('raw_' + f)} IS NULL) AS n_bad,"
        f" count_if({_num('raw_' + f)} IS NOT NULL) AS n_ok FROM c WHERE has_source"
        for f in ("TEMP", "Temperature", "RH", "PPM")
    )
)


ROOM_DAILY_COMPLETENESS_SQL = _over_readings(
    ", g AS (SELECT number, (epoch_us(JPtime) - epoch_us(lag(JPtime) OVER (PARTITION BY number ORDER BY JPtime))) / 1e6 AS iv FROM r),"
    " med AS (SELECT number, median(iv) AS m FROM g WHERE iv IS NOT NULL GROUP BY 1),"
    " d AS (SELECT number, CAST(JPtime AS DATE) AS day, count(*) AS n_readings FROM r GROUP BY 1, 2)"
    " SELECT d.number, d.day, d.n_readings, med.m AS median_seconds,"
    " CASE WHEN med.m > 0 THEN 86400.0 / med.m END AS expected_readings,"
    " d.n_readings / CASE WHEN med.m > 0 THEN 86400.0 / med.m END AS completeness"
    " FROM d LEFT JOIN med ON d.number = med.number"
).replace(")\n, g AS", "),\ng AS")
