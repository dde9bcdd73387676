"""Consolidation jobs: dump lines of the CO2 indices to the canonical readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.functions import timestamps as TS
from recordfold.operators.carry import carry_forward
from recordfold.operators.merge import merge_readings
from recordfold.operators.normalize import ARRIVAL, classify_lines, normalize_readings, rejected_lines
from recordfold.operators.normalize import reject_summary as summarize_rejects
from recordfold.schemas import READING_COLUMNS, READING_KEYS, READING_VALUES
from recordfold.session import cut_lineage, new_work_dir
from recordfold.sinks.files import write_version
from recordfold.sources.tables import read_readings, read_table

# Dump files consolidated by ``selected_files_readings`` unless told otherwise.
DEFAULT_SELECTED_FILES = ["2022_co2.json", "2023_co2.json"]


def co2_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "co2_hits", spread_out=True)


def normalized_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Every accepted CO2 dump line as one typed canonical reading, not merged."""
    return normalize_readings(co2_lines(spark, folder), **options)


def consolidated_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The canonical table: one best reading per room and Japan time.

    ``options`` are those of ``normalize_readings`` (``missing_utc``,
    ``offsets``, ``zero_is_missing``).
    """
    return merge_readings(normalized_readings(spark, folder, **options))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of CO2 dump lines that cannot be accepted, each with its reason."""
    return rejected_lines(classify_lines(co2_lines(spark, folder)))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many CO2 dump lines each file lost to each reject reason."""
    return summarize_rejects(rejected_readings(spark, folder))


def carried_utc_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical table with the legacy rule: a reading without utctime inherits the last one seen.

    The carry reads the normalized rows twice (blocks and their summary), so
    they are materialised once first.
    """
    rows = cut_lineage(normalized_readings(spark, folder))
    return merge_readings(carry_forward(rows, "utctime").select(*ARRIVAL, *READING_COLUMNS))


def derived_utc_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical table where a missing utctime is JPtime minus nine hours."""
    return consolidated_readings(spark, folder, missing_utc="derive")


def converted_offset_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical table where written time offsets are converted instead of dropped."""
    return consolidated_readings(spark, folder, offsets="convert")


def zero_temp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical table where a TEMP of zero is a real value."""
    return consolidated_readings(spark, folder, zero_is_missing=False)


def selected_files_readings(spark: SparkSession, folder: str, files=None) -> DataFrame:
    """Canonical table built from the dump files on an allow-list only (exact names)."""
    files = DEFAULT_SELECTED_FILES if files is None else list(files)
    lines = co2_lines(spark, folder).where(F.col("file_name").isin(files))
    return merge_readings(normalize_readings(lines))


def retract_dump_file(spark: SparkSession, folder: str, file_name: str = "co2_lab.json", out: str | None = None) -> DataFrame:
    """The readings to delete from the canonical table or to change in it, so that a dump file was never merged.

    Only readings that the file holds are merged anew. The table is written below ``out`` and then, as its
    next version, the corrected one; readers keep the former until the latter is complete.
    """
    out = out or new_work_dir(spark, "retraction")
    rows = cut_lineage(normalized_readings(spark, folder))
    table = read_readings(spark, write_version(merge_readings(rows), out))
    touched = cut_lineage(rows.where(F.col("file_name") == file_name).select(*READING_KEYS).distinct())
    others = rows.where(F.col("file_name") != file_name).join(touched, READING_KEYS, "left_semi")
    after = cut_lineage(merge_readings(others))
    write_version(table.join(touched, READING_KEYS, "left_anti").unionByName(after), out)

    new = after.select(*READING_KEYS, F.struct(*READING_VALUES).alias("new"))
    joined = table.join(touched, READING_KEYS, "left_semi").join(new, READING_KEYS, "left")
    same = F.struct(*READING_VALUES).eqNullSafe(F.col("new"))
    kind = F.when(F.col("new").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    return joined.where(~same).select(*READING_KEYS, kind.alias("op_type"), *[F.col(f"new.{c}") for c in READING_VALUES])


def parsed_instants(spark: SparkSession, folder: str) -> DataFrame:
    """True UTC instants of the JPtime and utctime text of every line with an object _source."""
    classified = classify_lines(co2_lines(spark, folder))
    src = F.col("src")
    return classified.where(src.isNotNull()).select(
        "file_name",
        "line_no",
        TS.instant_utc(src["JPtime"], TS.JST_SECONDS).alias("jp_utc"),
        TS.instant_utc(src["utctime"], 0).alias("utc_utc"),
    )


# DuckDB statements of the consolidation, over a view named co2_hits. The
# rules are restated in SQL from scratch: JSON checks, the time layouts with a
# round-trip check of every field, the number pattern, then the merge as
# first(value ORDER BY file_name, line_no) FILTER (WHERE value IS NOT NULL).
_TIME_RE = r"(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?(Z|[+-]\d\d:?[0-5]\d)?"
_NUM_RE = r"(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*"


def _parts_sql(text: str, alias: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_TIME_RE}') THEN regexp_extract({text}, '^{_TIME_RE}$', "
        f"['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'o']) END AS {alias}"
    )


def _wall_sql(m: str) -> str:
    w = (
        f"try(make_timestamp(try_cast({m}.y AS BIGINT), try_cast({m}.mo AS BIGINT), try_cast({m}.d AS BIGINT), "
        f"try_cast({m}.h AS BIGINT), try_cast({m}.mi AS BIGINT), try_cast({m}.s AS BIGINT)))"
    )
    ok = (
        f"year({w}) = try_cast({m}.y AS BIGINT) AND month({w}) = try_cast({m}.mo AS BIGINT) "
        f"AND day({w}) = try_cast({m}.d AS BIGINT) AND hour({w}) = try_cast({m}.h AS BIGINT) "
        f"AND minute({w}) = try_cast({m}.mi AS BIGINT) AND second({w}) = try_cast({m}.s AS BIGINT)"
    )
    micros = f"CASE WHEN {m}.f = '' THEN 0 ELSE rpad(substr({m}.f, 2), 6, '0')::BIGINT END"
    return f"CASE WHEN {ok} THEN {w} + to_microseconds({micros}) END"


def _offset_sql(m: str) -> str:
    digits = f"replace({m}.o, ':', '')"
    return (
        f"CASE WHEN {m}.o = '' THEN NULL WHEN {m}.o = 'Z' THEN 0 ELSE (CASE WHEN left({m}.o, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (substr({digits}, 2, 2)::BIGINT * 3600 + substr({digits}, 4, 2)::BIGINT * 60) END"
    )

def _num_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_NUM_RE}') "
        f"THEN try_cast(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


_FIELDS = ["number", "JPtime", "TEMP", "utctime", "RH", "ip", "PPM", "Temperature", "data", "index_name", "ms"]

def co2_lines_sql(where: str = "", missing_utc: str = "null", zero_is_missing: bool = True, offsets: str = "ignore") -> str:
    """CTEs ``c`` (classified lines) and ``n`` (normalized readings) over co2_hits."""
    temp_missing = (
        f"{_num_sql('raw_TEMP')} IS NULL OR {_num_sql('raw_TEMP')} = 0" if zero_is_missing else f"{_num_sql('raw_TEMP')} IS NULL"
    )
    jp, utc = "wall_jp", "wall_utc"
    if offsets == "convert":
        jp = f"(wall_jp - to_seconds(coalesce({_offset_sql('m_jp')}, 32400)) + INTERVAL 9 HOUR)"
        utc = f"(wall_utc - to_seconds(coalesce({_offset_sql('m_utc')}, 0)))"
    jp_time = f"coalesce({jp}, {utc} + INTERVAL 9 HOUR)"
    utc_time = utc
    if missing_utc == "derive":
        utc_time = f"coalesce({utc}, {jp_time} - INTERVAL 9 HOUR)"
    elif missing_utc == "carry":
        utc_time = f"last_value({utc} IGNORE NULLS) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        "WITH l AS (SELECT file_name, line_no, line,"
        " regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*') AS is_blank,"
        " CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object"
        f" FROM co2_hits {where}),\n"
        "s AS (SELECT *, CASE WHEN is_object THEN coalesce(json_type(line, '$._source') = 'OBJECT', false) ELSE false END"
        " AS has_source FROM l),\n"
        "f AS (SELECT *, "
        + ", ".join(f"CASE WHEN has_source THEN json_extract_string(line, '$._source.{c}') END AS raw_{c}" for c in _FIELDS)
        + " FROM s),\n"
        "m AS (SELECT *, " + _parts_sql("raw_JPtime", "m_jp") + ", " + _parts_sql("raw_utctime", "m_utc") + " FROM f),\n"
        "t AS (SELECT *, " + _wall_sql("m_jp") + " AS wall_jp, " + _wall_sql("m_utc") + " AS wall_utc FROM m),\n"
        "c AS (SELECT *, CASE WHEN is_blank THEN 'blank' WHEN NOT is_object THEN 'bad_json'"
        " WHEN NOT has_source THEN 'no_source'"
        " WHEN coalesce(raw_JPtime, '') = '' AND coalesce(raw_utctime, '') = '' THEN 'no_time'"
        " WHEN raw_number IS NULL THEN 'no_key'"
        " WHEN (coalesce(raw_JPtime, '') <> '' AND wall_jp IS NULL) OR (coalesce(raw_utctime, '') <> '' AND wall_utc IS NULL)"
        " THEN 'bad_time' ELSE 'accepted' END AS status FROM t),\n"
        "n AS (SELECT file_name, line_no, upper(raw_number) AS number,"
        f" {jp_time} AS JPtime,"
        f" CASE WHEN {temp_missing} THEN {_num_sql('raw_Temperature')} ELSE {_num_sql('raw_TEMP')} END AS TEMP,"
        f" {utc_time} AS utctime, " + _num_sql("raw_RH") + " AS RH, raw_ip AS ip, " + _num_sql("raw_PPM") + " AS PPM, "
        + _num_sql("raw_Temperature") + " AS Temperature, raw_data AS data, raw_index_name AS index_name, raw_ms AS ms"
        " FROM c WHERE status = 'accepted')\n"
    )


def merged_sql(source: str = "n") -> str:
    """SELECT of the first-non-null merge of normalized rows in CTE ``source``."""
    return (
        "SELECT number, JPtime, "
        + ", ".join(
            f"first({c} ORDER BY file_name, line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"
            for c in _FIELDS
            if c not in ("number", "JPtime")
        )
        + f" FROM {source} GROUP BY number, JPtime"
    )


CO2_LINES_SQL = co2_lines_sql()

CONSOLIDATE_REJECTS_SQL = CO2_LINES_SQL + (
    "SELECT file_name, line_no, status AS reason, line FROM c WHERE status NOT IN ('blank', 'accepted')"
)

NORMALIZE_READINGS_SQL = CO2_LINES_SQL + "SELECT * FROM n"

REJECT_SUMMARY_SQL = CO2_LINES_SQL + (
    "SELECT file_name, status AS reason, count(*) AS n_lines, min(line_no) AS first_line_no FROM c"
    " WHERE status NOT IN ('blank', 'accepted') GROUP BY 1, 2"
)

CONSOLIDATE_READINGS_SQL = CO2_LINES_SQL + merged_sql()

CONSOLIDATE_DERIVE_UTC_SQL = co2_lines_sql(missing_utc="derive") + merged_sql()

CONSOLIDATE_KEEP_ZERO_TEMP_SQL = co2_lines_sql(zero_is_missing=False) + merged_sql()

CONSOLIDATE_CARRY_UTC_SQL = co2_lines_sql(missing_utc="carry") + merged_sql()

CONSOLIDATE_CONVERT_OFFSETS_SQL = co2_lines_sql(offsets="convert") + merged_sql()

CONSOLIDATE_SELECTED_FILES_SQL = co2_lines_sql("WHERE file_name IN ('2022_co2.json', '2023_co2.json')") + merged_sql()



PARSE_INSTANTS_SQL = CO2_LINES_SQL + (
    "SELECT file_name, line_no, wall_jp - to_seconds(coalesce(" + _offset_sql("m_jp") + ", 32400)) AS jp_utc,"
    " wall_utc - to_seconds(coalesce(" + _offset_sql("m_utc") + ", 0)) AS utc_utc FROM c WHERE has_source"
)
