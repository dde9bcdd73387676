"""Dump-file selection jobs."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators.fields import field_inventory
from recordfold.sources import dumps
from recordfold.sources.tables import read_table


def select_files(spark: SparkSession, folder: str, dump_dir: str = "jsons", allow=None) -> DataFrame:
    """Names of the files in ``dump_dir`` that are read as dumps."""
    return dumps.select_files(read_table(spark, folder, "dump_files"), dump_dir, allow)


def select_indices(spark: SparkSession, folder: str, pattern: str = ".*co2.*") -> DataFrame:
    """Dump lines of every index matching ``pattern``, across CO2 and trip-log dumps."""
    lines = dumps.union_dumps(read_table(spark, folder, "co2_hits", spread_out=True), read_table(spark, folder, "leaf_hits"))
    return dumps.select_indices(lines, pattern)


def source_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of all dumped documents, CO2 readings and trip logs, with their JSON types."""
    lines = dumps.union_dumps(read_table(spark, folder, "co2_hits", spread_out=True), read_table(spark, folder, "leaf_hits"))
    return field_inventory(lines)


# DuckDB statements, over views named dump_files, co2_hits and leaf_hits.
SELECT_FILES_SQL = """
SELECT DISTINCT file_name FROM dump_files WHERE dump_dir = 'jsons' AND suffix(file_name, '.json')
"""

SELECT_INDICES_SQL = """
SELECT file_name, line_no, CASE WHEN json_valid(line) THEN json_extract_string(line, '$._index') END AS index_name
FROM (SELECT * FROM co2_hits UNION ALL SELECT * FROM leaf_hits)
WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
           THEN json_type(line, '$._index') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(line, '$._index'), '.*co2.*') END
"""
