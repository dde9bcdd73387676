"""Trip-log jobs: exact copy, copy checks and duplicate lines."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators import documents as D
from recordfold.sources.tables import read_table


def trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leaf_hits", spread_out=True)


def target_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leaf_target")


def copy_trip_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip-log document, unchanged, with the index named after its dump file."""
    return D.copied_documents(trip_lines(spark, folder))


def compare_trip_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of equal trip logs counted in the dumps and in the target store."""
    return D.compare_documents(copy_trip_logs(spark, folder), target_documents(spark, folder))


def trip_counts_per_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per trip-log index in the dumps and in the target store."""
    return D.counts_per_index(D.documents_in(trip_lines(spark, folder)), target_documents(spark, folder))


def trip_recopy(spark: SparkSession, folder: str) -> DataFrame:
    """Documents to copy again so the target holds each dumped trip log as often as the dumps."""
    return D.recopy_plan(copy_trip_logs(spark, folder), target_documents(spark, folder))


def trip_target_strays(spark: SparkSession, folder: str) -> DataFrame:
    """Target-store trip logs equal to no dumped document."""
    return D.target_strays(copy_trip_logs(spark, folder), target_documents(spark, folder))


def trip_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-log dump lines that occur more than once verbatim."""
    return D.duplicate_lines(trip_lines(spark, folder))


def co2_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 dump lines that occur more than once verbatim, across all files."""
    return D.duplicate_lines(read_table(spark, folder, "co2_hits"))


# DuckDB statements, over views named co2_hits, leaf_hits and leaf_target.
def duplicate_lines_sql(table: str) -> str:
    """Verbatim repeated non-blank lines of ``table`` with their first position."""
    return f"""
WITH t AS (SELECT * FROM {table} WHERE NOT regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*')),
g AS (SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS f
      FROM t GROUP BY line HAVING count(*) >= 2)
SELECT g.line, g.copies, g.files, g.f AS first_file_name,
       (SELECT min(t.line_no) FROM t WHERE t.line = g.line AND t.file_name = g.f) AS first_line_no
FROM g
"""


DUPLICATE_LINES_SQL = duplicate_lines_sql("co2_hits")

TRIP_DUPLICATE_LINES_SQL = duplicate_lines_sql("leaf_hits")

TRIP_COUNTS_PER_INDEX_SQL = r"""
WITH s AS (SELECT regexp_replace(file_name, '\.json$', '') AS index_name, count(*) AS n FROM leaf_hits
           WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                      THEN json_type(line, '$._source') = 'OBJECT' END
           GROUP BY 1),
t AS (SELECT index_name, count(*) AS n FROM leaf_target GROUP BY 1)
SELECT coalesce(s.index_name, t.index_name) AS index_name, coalesce(s.n, 0) AS n_source,
       coalesce(t.n, 0) AS n_target, coalesce(t.n, 0) - coalesce(s.n, 0) AS diff
FROM s FULL JOIN t ON s.index_name = t.index_name
"""
