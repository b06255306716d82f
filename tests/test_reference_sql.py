"""Every job that the reference SQL can state exactly, compared with that SQL row for row.

The SQL is the plain statement of each result (join everything, then filter)
run in DuckDB over the same tables; the jobs use the Spark plans. Both the
regular tables and the small copy full of nulls, repeats and repeated keys
are checked.
"""

from __future__ import annotations

import pytest
from row_helpers import assert_same_rows, duckdb_over

from beatline import jobs
from beatline.operators import analytics_sql as AS
from beatline.operators import feeds_sql as FS
from beatline.operators import history_sql as HS
from beatline.sources import store_sql as SS

CASES = {
    "count_by_district": (jobs.count_by_district, AS.COUNT_BY_DISTRICT_SQL),
    "count_by_type": (jobs.count_by_type, AS.COUNT_BY_TYPE_SQL),
    "count_by_district_type": (jobs.count_by_district_type, AS.COUNT_BY_DISTRICT_TYPE_SQL),
    "count_types_in_top_district": (jobs.count_types_in_top_district, AS.COUNT_TYPES_IN_TOP_DISTRICT_SQL),
    "district_column_max": (jobs.district_column_max, AS.DISTRICT_COLUMN_MAX_SQL),
    "district_column_min": (jobs.district_column_min, AS.DISTRICT_COLUMN_MIN_SQL),
    "distinct_rows": (jobs.distinct_rows, AS.DISTINCT_ROWS_SQL),
    "most_common_type_per_district": (jobs.most_common_type_per_district, AS.MOST_COMMON_TYPE_PER_DISTRICT_SQL),
    "least_common_type_per_district": (jobs.least_common_type_per_district, AS.LEAST_COMMON_TYPE_PER_DISTRICT_SQL),
    "distinct_ids_per_district": (jobs.distinct_ids_per_district, AS.DISTINCT_IDS_PER_DISTRICT_SQL),
    "filter_district": (jobs.filter_district, AS.FILTER_DISTRICT_SQL),
    "rows_of_top_district": (jobs.rows_of_top_district, AS.ROWS_OF_TOP_DISTRICT_SQL),
    "top_district": (jobs.top_district, AS.TOP_DISTRICT_SQL),
    "type_extremes": (jobs.type_extremes, AS.TYPE_EXTREMES_SQL),
    "top_district_type_extremes": (jobs.top_district_type_extremes, AS.TOP_DISTRICT_TYPE_EXTREMES_SQL),
    "title_case_districts": (jobs.title_case_districts, AS.TITLE_CASE_DISTRICTS_SQL),
    "lower_case_labels": (jobs.lower_case_labels, AS.LOWER_CASE_LABELS_SQL),
    "chart_data": (jobs.chart_data, AS.CHART_DATA_SQL),
    "rank_district_extremes": (jobs.rank_district_extremes, AS.RANK_DISTRICT_EXTREMES_SQL),
    "district_report": (jobs.district_report, AS.DISTRICT_REPORT_SQL),
    "from_csv_insights": (jobs.from_csv_insights, AS.INSIGHTS_SQL),
    "scan_structured_csv": (jobs.scan_structured_csv, AS.SCAN_STRUCTURED_CSV_SQL),
    "write_structured_csv": (jobs.write_structured_csv_roundtrip, AS.SCAN_STRUCTURED_CSV_SQL),
    "point_ewkt": (jobs.point_ewkt_rows, AS.POINT_EWKT_SQL),
    "coordinate_text": (jobs.coordinate_text_values, AS.COORDINATE_TEXT_SQL),
    "district_from_filename": (jobs.district_from_filename, FS.DISTRICT_FROM_FILENAME_SQL),
    "kind_from_filename": (jobs.kind_from_filename, FS.KIND_FROM_FILENAME_SQL),
    "route_by_kind": (jobs.route_by_kind, FS.ROUTE_BY_KIND_SQL),
    "skipped_files": (jobs.skipped_files, FS.SKIPPED_FILES_SQL),
    "validate_feed_headers": (jobs.validate_feed_headers, FS.VALIDATE_FEED_HEADERS_SQL),
    "feed_manifest": (jobs.feed_manifest, FS.FEED_MANIFEST_SQL),
    "scan_street_feed": (jobs.scan_street_feed, FS.SCAN_STREET_FEED_SQL),
    "scan_outcomes_feed": (jobs.scan_outcomes_feed, FS.SCAN_OUTCOMES_FEED_SQL),
    "project_street": (jobs.project_street, FS.PROJECT_STREET_SQL),
    "project_outcomes": (jobs.project_outcomes, FS.PROJECT_OUTCOMES_SQL),
    "union_feeds_by_name": (jobs.union_feeds_by_name, FS.UNION_FEEDS_BY_NAME_SQL),
    "select_canonical": (jobs.select_canonical, FS.SELECT_CANONICAL_SQL),
    "unpaired_rows": (jobs.unpaired_rows, FS.UNPAIRED_ROWS_SQL),
    "drop_missing_id": (jobs.drop_missing_id, FS.DROP_MISSING_ID_SQL),
    "join_feeds": (jobs.join_feeds, FS.JOIN_FEEDS_SQL),
    "resolve_outcome": (jobs.resolve_outcome, FS.RESOLVE_OUTCOME_SQL),
    "extract_structured_dataset": (jobs.extract_structured_dataset, FS.EXTRACT_STRUCTURED_DATASET_SQL),
    "incremental_extract_new_uploads": (jobs.incremental_extract_new_uploads, FS.EXTRACT_STRUCTURED_DATASET_SQL),
    "id_less_rows_dropped": (jobs.id_less_rows_dropped, FS.ID_LESS_ROWS_DROPPED_SQL),
    "coordinate_mismatches": (jobs.coordinate_mismatches, FS.COORDINATE_MISMATCHES_SQL),
    "cross_folder_outcomes": (jobs.cross_folder_outcomes, FS.CROSS_FOLDER_OUTCOMES_SQL),
    "multi_outcome_crimes": (jobs.multi_outcome_crimes, FS.MULTI_OUTCOME_CRIMES_SQL),
    "parse_fields": (jobs.parse_fields, FS.PARSE_FIELDS_SQL),
    "insert_new_crimes": (jobs.insert_new_crimes, SS.INSERT_NEW_CRIMES_SQL),
    "load_crime_store": (jobs.load_crime_store, SS.LOAD_CRIME_STORE_SQL),
    "resume_interrupted_load": (jobs.resume_interrupted_load, SS.LOAD_CRIME_STORE_SQL),
    "load_crimes_to_database": (jobs.load_crimes_to_database, SS.LOAD_CRIME_STORE_SQL),
    "incident_status_history": (jobs.incident_status_history, HS.INCIDENT_STATUS_HISTORY_SQL),
    "statuses_over_time": (jobs.statuses_over_time, HS.STATUSES_OVER_TIME_SQL),
    "crime_subtotals": (jobs.crime_subtotals, HS.CRIME_SUBTOTALS_SQL),
    "unusual_months": (jobs.unusual_months, HS.UNUSUAL_MONTHS_SQL),
    "extract_load_report": (jobs.extract_load_report, SS.EXTRACT_LOAD_REPORT_SQL),
    "load_summary": (jobs.load_summary, SS.LOAD_SUMMARY_SQL),
    "select_all_stored": (jobs.select_all_stored, SS.SELECT_ALL_STORED_SQL),
    "ensure_store_schema": (jobs.ensure_store_schema, SS.ENSURE_STORE_SCHEMA_SQL),
    "query_store_counts": (jobs.query_store_counts, SS.QUERY_STORE_COUNTS_SQL),
    "store_insights": (jobs.store_insights, SS.STORE_INSIGHTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, duckdb_over(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    data_dir, con = tables
    job, sql = CASES[name]
    if name in ("extract_structured_dataset", "extract_load_report") and data_dir.endswith("/odd"):
        with pytest.raises(ValueError, match="lacks the column"):  # some files there have no header
            job(spark, data_dir)
        return
    assert_same_rows(job(spark, data_dir), con, sql)
