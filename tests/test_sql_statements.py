"""Jobs whose result SQL can state, compared with their DuckDB statements."""

import datetime

import duckdb
import pandas as pd
import pytest

from recordfold.plans import bulk, consolidation, files, live, migration, reports, streams, trips
from test_reports import assert_same, frame

TABLES = ["co2_migrated", "co2_hits", "co2_live", "leaf_hits", "leaf_target", "bulk_responses", "dump_files"]

CASES = [
    (consolidation.rejected_readings, consolidation.CONSOLIDATE_REJECTS_SQL, ["file_name", "line_no"]),
    (consolidation.reject_summary, consolidation.REJECT_SUMMARY_SQL, ["file_name", "reason"]),
    (consolidation.normalized_readings, consolidation.NORMALIZE_READINGS_SQL, ["file_name", "line_no"]),
    (consolidation.consolidated_readings, consolidation.CONSOLIDATE_READINGS_SQL, ["number", "JPtime"]),
    (consolidation.derived_utc_readings, consolidation.CONSOLIDATE_DERIVE_UTC_SQL, ["number", "JPtime"]),
    (consolidation.carried_utc_readings, consolidation.CONSOLIDATE_CARRY_UTC_SQL, ["number", "JPtime"]),
    (consolidation.converted_offset_readings, consolidation.CONSOLIDATE_CONVERT_OFFSETS_SQL, ["number", "JPtime"]),
    (consolidation.zero_temp_readings, consolidation.CONSOLIDATE_KEEP_ZERO_TEMP_SQL, ["number", "JPtime"]),
    (consolidation.selected_files_readings, consolidation.CONSOLIDATE_SELECTED_FILES_SQL, ["number", "JPtime"]),
    (reports.room_daily_stats, reports.ROOM_DAILY_STATS_SQL, ["number", "day"]),
    (reports.ppm_exceedance_hours, reports.PPM_EXCEEDANCE_HOURS_SQL, ["number", "hour_start"]),
    (reports.room_coverage_gaps, reports.ROOM_COVERAGE_GAPS_SQL, ["number", "gap_start"]),
    (reports.reading_cadence, reports.READING_CADENCE_SQL, ["number"]),
    (reports.room_daily_completeness, reports.ROOM_DAILY_COMPLETENESS_SQL, ["number", "day"]),
    (reports.file_monthly_volume, reports.FILE_MONTHLY_VOLUME_SQL, ["file_name", "month"]),
    (reports.busiest_rooms, reports.BUSIEST_ROOMS_SQL, ["rank"]),
    (reports.latest_reading_per_room, reports.LATEST_READING_PER_ROOM_SQL, ["number"]),
    (reports.daily_top_ppm_rooms, reports.DAILY_TOP_PPM_ROOMS_SQL, ["day", "rank"]),
    (reports.room_addresses, reports.ROOM_ADDRESSES_SQL, ["number", "ip"]),
    (reports.key_conflicts, reports.KEY_CONFLICTS_SQL, ["number", "JPtime", "column_name"]),
    (reports.late_lines, reports.LATE_LINES_SQL, ["file_name", "line_no"]),
    (migration.backfill_gap, migration.BACKFILL_GAP_SQL, ["number", "JPtime"]),
    (reports.time_disagreement, reports.TIME_DISAGREEMENT_SQL, ["file_name", "line_no"]),
    (reports.room_key_variants, reports.ROOM_KEY_VARIANTS_SQL, ["number", "raw_number"]),
    (reports.temp_fallback_audit, reports.TEMP_FALLBACK_AUDIT_SQL, ["number"]),
    (reports.audit_measures, reports.AUDIT_MEASURES_SQL, ["field"]),
    (consolidation.parsed_instants, consolidation.PARSE_INSTANTS_SQL, ["file_name", "line_no"]),
    (migration.migration_reconcile, migration.MIGRATION_RECONCILE_SQL, ["number", "JPtime"]),
    (migration.unified_timeline, migration.UNIFIED_TIMELINE_SQL, ["number", "JPtime"]),
    (migration.gap_summary, migration.GAP_SUMMARY_SQL, ["lo"]),
    (migration.missing_from_migration, migration.MISSING_FROM_MIGRATION_SQL, ["number", "JPtime"]),
    (migration.merge_incremental_dumps, migration.MERGE_INCREMENTAL_DUMPS_SQL, ["number", "JPtime"]),
    (bulk.bulk_action_outcomes, bulk.BULK_ACTION_OUTCOMES_SQL, ["action_no"]),
    (bulk.bulk_failures, bulk.BULK_FAILURES_SQL, ["action_no"]),
    (bulk.bulk_status_summary, bulk.BULK_STATUS_SUMMARY_SQL, ["index_name", "attempt", "status"]),
    (bulk.bulk_throughput_per_minute, bulk.BULK_THROUGHPUT_PER_MINUTE_SQL, ["minute"]),
    (bulk.bulk_error_reasons, bulk.BULK_ERROR_REASONS_SQL, ["error_type"]),
    (bulk.bulk_duplicate_ids, bulk.BULK_DUPLICATE_IDS_SQL, ["doc_id"]),
    (files.select_files, files.SELECT_FILES_SQL, ["file_name"]),
    (files.select_indices, files.SELECT_INDICES_SQL, ["file_name", "line_no"]),
    (trips.co2_duplicate_lines, trips.DUPLICATE_LINES_SQL, ["line"]),
    (trips.trip_duplicate_lines, trips.TRIP_DUPLICATE_LINES_SQL, ["line"]),
    (trips.trip_counts_per_index, trips.TRIP_COUNTS_PER_INDEX_SQL, ["index_name"]),
    (reports.count_per_file, reports.COUNT_PER_FILE_SQL, ["file_name"]),
    (live.live_hourly_stats, live.LIVE_HOURLY_STATS_SQL, ["number", "hour_start"]),
    (live.live_duplicate_readings, live.LIVE_DUPLICATE_READINGS_SQL, ["number", "utc"]),
    (live.live_history_by_room, live.LIVE_HISTORY_BY_ROOM_SQL, ["number"]),
    (streams.stream_live_hourly_stats, live.LIVE_HOURLY_STATS_SQL, ["number", "hour_start"]),
    (streams.stream_live_dedupe, live.LIVE_DEDUPE_SQL, ["number", "utc"]),
]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    df = con.execute(sql).df()
    return df.astype(object).where(df.notna(), None)


def _fill_keys(df, keys):
    df = df.copy()
    for k in keys:
        df[k] = df[k].map(lambda v: "\0null" if v is None or (isinstance(v, float) and v != v) else v)
    return df


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, request, folder_name, job, sql, keys):
    folder = request.getfixturevalue(folder_name)
    exp = duck(folder, sql)
    got = frame(job(spark, folder))
    if len(exp) == 0:
        assert len(got) == 0
        return
    for c in exp.columns:
        if isinstance(exp[c].iloc[0], (list, tuple)) or hasattr(exp[c].iloc[0], "tolist"):
            exp[c] = exp[c].map(lambda v: list(v) if v is not None else None)
    got = got[list(exp.columns)]
    for c in exp.columns:
        sample = [v for v in list(got[c]) + list(exp[c]) if v is not None and not (isinstance(v, float) and v != v)]
        if sample and isinstance(sample[0], (datetime.date, pd.Timestamp)):
            got[c] = [None if v is None or v is pd.NaT else pd.Timestamp(v) for v in got[c]]
            exp[c] = [None if v is None or v is pd.NaT else pd.Timestamp(v) for v in exp[c]]
    assert_same(_fill_keys(got, keys), _fill_keys(exp, keys), keys)
