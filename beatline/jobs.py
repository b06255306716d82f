"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

Input tables are Parquet files named ``<table>.parquet`` in ``data_dir``:
``feed_files``, ``street_records``, ``outcome_records`` (the upload tree),
``structured_rows`` (a saved structured dataset) and ``stored_crimes`` (the
keyed store). Jobs that write (saved CSV, the store) use a fresh folder under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import coordinate_text, parse_double, point_ewkt
from beatline.operators import analytics as A
from beatline.operators import diagnostics as D
from beatline.operators import feeds as FD
from beatline.operators import overlaps as O
from beatline.operators import places as P
from beatline.operators import reconcile as R
from beatline.operators import registers as G
from beatline.operators import status_history as H
from beatline.operators import trends as T
from beatline.plans.analysis import report_as_one_frame, report_tables
from beatline.plans.extract import build_structured, extract_to_csv
from beatline.plans.incremental import IncrementalExtract
from beatline.session import work_dir
from beatline.sources import csv_tree as CT
from beatline.sources import database as DB
from beatline.sources import store as S
from beatline.sources.csv_files import read_structured_csv, write_structured_csv
from beatline.sources.tables import FeedTables, read_feed_tables, read_stored_crimes, read_structured_rows, read_table


# --- upload tree: files, scans and projections -------------------------------------------


def district_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "feed_files")
    c = FD.classify_files(files)
    return c.select("file_id", "slug", "districtName")


def kind_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "feed_files")
    return FD.classify_files(files).select("file_id", F.col("fileType").alias("kind"))


def route_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.route_by_kind(read_feed_tables(spark, data_dir))


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.skipped_files(read_table(spark, data_dir, "feed_files"))


def validate_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.validate_feed_headers(read_table(spark, data_dir, "feed_files"))


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_manifest(read_feed_tables(spark, data_dir))


def scan_street_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.scan_street_feed(read_feed_tables(spark, data_dir))


def scan_outcomes_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.scan_outcomes_feed(read_feed_tables(spark, data_dir))


def project_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.project_street(FD.scan_street_feed(read_feed_tables(spark, data_dir)))


def project_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.project_outcomes(FD.scan_outcomes_feed(read_feed_tables(spark, data_dir)))


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    street = read_table(spark, data_dir, "street_records")
    return street.select(
        F.col("longitude").alias("longitude_text"),
        F.col("latitude").alias("latitude_text"),
        parse_double("longitude").alias("longitude"),
        parse_double("latitude").alias("latitude"),
    )


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return FD.projected_feeds(read_feed_tables(spark, data_dir))


def union_feeds_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    return R.union_feeds_by_name(street, outcomes).select(
        "feed", "sourceDir", "crimeID", "districtName", "latitude", "longitude", "crimeType", "lastOutcome"
    )


def select_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    return R.select_canonical(R.union_feeds_by_name(street, outcomes))


def unpaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unpaired_rows(*_feeds(spark, data_dir))


def drop_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.drop_missing_id(*_feeds(spark, data_dir))


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    with_id = F.col("crimeID").isNotNull()
    return R.join_feeds(street.where(with_id), outcomes.where(with_id))


def resolve_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    with_id = F.col("crimeID").isNotNull()
    return R.resolve_joined_outcome(R.join_feeds(street.where(with_id), outcomes.where(with_id)))


def cross_folder_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    return D.cross_folder_outcomes(street, outcomes)


def coordinate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    street, outcomes = FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False)
    return D.coordinate_mismatches(street, outcomes)


def id_less_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.id_less_rows_dropped(*_feeds(spark, data_dir))


# --- extract mode ------------------------------------------------------------------------


def extract_structured_dataset(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The dataset of an upload tree, saved as CSV under ``output_path`` (by default a new shared folder)."""
    return extract_to_csv(spark, read_feed_tables(spark, data_dir), output_path or work_dir(spark, "extract_structured_dataset"))


def multi_outcome_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_outcome_crimes(build_structured(read_feed_tables(spark, data_dir)))


def _extracted(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return extract_to_csv(spark, read_feed_tables(spark, data_dir), work_dir(spark, name))


def extract_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.insights(_extracted(spark, data_dir, "extract_insights"))


def extract_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.chart_data(_extracted(spark, data_dir, "extract_chart_data"))


def extract_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.district_report(_extracted(spark, data_dir, "extract_district_report"))


def extract_and_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_dir(spark, "extract_and_load_store")
    ds = extract_to_csv(spark, read_feed_tables(spark, data_dir), f"{folder}/structured")
    store_path = f"{folder}/store"
    S.ensure_store(spark, store_path, seed=read_stored_crimes(spark, data_dir))
    return S.load_store(spark, ds, store_path).store


def extract_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feeds and load them into the store; per district, the rows offered and what became of them."""
    folder = work_dir(spark, "extract_load_report")
    ds = extract_to_csv(spark, read_feed_tables(spark, data_dir), f"{folder}/structured")
    S.ensure_store(spark, f"{folder}/store", seed=read_stored_crimes(spark, data_dir))
    return S.load_and_report(spark, ds, f"{folder}/store")[1]


def extract_mode_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files to saved CSV, keyed store load, both chart series, the findings and the per-district tables."""
    folder = work_dir(spark, "extract_mode_run")
    ds = extract_to_csv(spark, read_feed_tables(spark, data_dir), f"{folder}/structured")
    store_path = f"{folder}/store"
    stored = S.ensure_store(spark, store_path, seed=read_stored_crimes(spark, data_dir))
    # The summary compares the batch with the store as it was before this
    # load, so its single row is taken before the load appends.
    summary = S.load_summary(ds, stored)
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    S.load_store(spark, ds, store_path)
    tables = report_tables(ds)
    tables["load_summary"] = summary
    return report_as_one_frame(tables)


# --- default mode: a saved structured dataset --------------------------------------------


def _ds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_structured_rows(spark, data_dir)


def scan_structured_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ds(spark, data_dir)


def write_structured_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "write_structured_csv")
    write_structured_csv(_ds(spark, data_dir), path)
    return read_structured_csv(spark, path)


def count_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_by_district(_ds(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_by_type(_ds(spark, data_dir))


def count_by_district_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_by_district_type(_ds(spark, data_dir))


def count_types_in_top_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.count_types_in_top_district(_ds(spark, data_dir))


def district_column_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.district_column_max(_ds(spark, data_dir))


def district_column_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.district_column_min(_ds(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_rows(_ds(spark, data_dir))


def most_common_type_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.most_common_type_per_district(_ds(spark, data_dir))


def least_common_type_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.least_common_type_per_district(_ds(spark, data_dir))


def distinct_ids_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_ids_per_district(_ds(spark, data_dir))


def approx_distinct_ids_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_ids_per_district(_ds(spark, data_dir))


def rank_district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rank_district_extremes(_ds(spark, data_dir))


def top_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_district(_ds(spark, data_dir))


def type_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.type_extremes(_ds(spark, data_dir))


def top_district_type_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_district_type_extremes(_ds(spark, data_dir))


def title_case_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.title_case_districts(_ds(spark, data_dir))


def lower_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lower_case_labels(_ds(spark, data_dir))


def filter_district(spark: SparkSession, data_dir: str, name: str = "Greater Dunmore") -> DataFrame:
    return A.filter_district(_ds(spark, data_dir), name)


def rows_of_top_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rows_of_top_district(_ds(spark, data_dir))


def from_csv_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.insights(_ds(spark, data_dir))


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.district_report(_ds(spark, data_dir))


def chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.chart_data(_ds(spark, data_dir))


def from_csv_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four questions over a saved dataset: both charts, the findings and the per-district tables."""
    return report_as_one_frame(report_tables(_ds(spark, data_dir)))


def point_ewkt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    return ds.select(
        "crimeID", "latitude", "longitude",
        point_ewkt(coordinate_text("longitude"), coordinate_text("latitude")).alias("location"),
    )


def coordinate_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = _ds(spark, data_dir)
    values = ds.select(F.explode(F.array("latitude", "longitude")).alias("value"))
    finite = values.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    return finite.distinct().select("value", coordinate_text("value").alias("text"))


# --- the keyed store ---------------------------------------------------------------------


def _seeded_store(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{work_dir(spark, name)}/store"
    S.ensure_store(spark, path, seed=read_stored_crimes(spark, data_dir))
    return path


def select_all_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_crimes(spark, data_dir)


def ensure_store_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "ensure_store_schema")
    S.ensure_store(spark, path)
    return S.ensure_store(spark, path)


def insert_new_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.insert_new_crimes(_ds(spark, data_dir), read_stored_crimes(spark, data_dir))


def load_crime_store(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "load_crime_store")
    return S.load_store(spark, _ds(spark, data_dir), path).store


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.load_summary(_ds(spark, data_dir), read_stored_crimes(spark, data_dir))


def query_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.query_store_counts(read_stored_crimes(spark, data_dir))


def store_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.insights(S.stored_as_structured(read_stored_crimes(spark, data_dir)))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load into a store that a stopped load has left with about a quarter of the new rows.

    The load compares the batch with the store as it finds it and writes only the ids still
    missing; another one inserts nothing. The store afterwards equals one uninterrupted load.
    """
    path = _seeded_store(spark, data_dir, "resume_interrupted_load")
    batch = _ds(spark, data_dir)
    new = S.insert_new_crimes(batch, S.read_store(spark, path))
    new.where(F.pmod(F.xxhash64("crime_id"), F.lit(4)) == 0).write.mode("append").parquet(path)
    S.load_store(spark, batch, path)
    return S.load_store(spark, batch, path).store


def load_crimes_to_database(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "crimes") -> DataFrame:
    """Load the saved dataset into a database table keyed on crime_id, after the store's earlier rows.

    ``url`` is a JDBC URL; by default an in-memory Derby database inside this
    Spark application, which only this process can see (for local runs). The
    table is seeded with ``stored_crimes`` (stored rows win), then the dataset
    is loaded; the table's rows are returned.
    """
    db = DB.Database(url or f"jdbc:derby:memory:beatline_{uuid.uuid4().hex};create=true", table)
    DB.ensure_table(spark, db)
    DB.insert_store_rows(spark, db, read_stored_crimes(spark, data_dir))
    return DB.load_crimes_to_database(spark, _ds(spark, data_dir), db)


def _upload_midpoint(files: DataFrame):
    bounds = files.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    if bounds["lo"] is None:
        return None
    return bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2


def incremental_extract_new_uploads(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Two refreshes of a saved dataset: files uploaded before ``cutoff``, then the files after it.

    ``cutoff`` (a datetime) defaults to the midpoint of the earliest and latest
    upload times. The second refresh reads only the later files' rows and
    recomputes only the folders they are in; its result equals a full
    extract over all files. A third refresh finds no new files and changes
    nothing.
    """
    tables = read_feed_tables(spark, data_dir)
    cutoff = _upload_midpoint(tables.files) if cutoff is None else cutoff
    extract = IncrementalExtract(spark, work_dir(spark, "incremental_extract"))
    if cutoff is not None:
        early = FeedTables(tables.files.where(F.col("modified_at") < F.lit(cutoff)), tables.street, tables.outcomes)
        extract.refresh(early)
    extract.refresh(tables)
    extract.refresh(tables)
    return extract.dataset()


# --- registers and time series -----------------------------------------------------------


def monthly_counts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.monthly_counts_by_district(FD.scan_street_feed(read_feed_tables(spark, data_dir)))


def outcome_filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feed_tables(spark, data_dir)
    return G.outcome_filing_lag(FD.scan_street_feed(tables), FD.scan_outcomes_feed(tables))


def latest_outcome_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.latest_outcome_per_incident(read_feed_tables(spark, data_dir))


def stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feed_tables(spark, data_dir)
    return G.stale_statuses(tables, build_structured(tables))


def incident_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.incident_status_history(read_feed_tables(spark, data_dir))


def statuses_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.statuses_over_time(H.incident_status_history(read_feed_tables(spark, data_dir)))


def crime_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.crime_subtotals(FD.scan_street_feed(read_feed_tables(spark, data_dir)))


def unusual_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.unusual_months(monthly_counts_by_district(spark, data_dir))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.near_repeat_incidents(FD.scan_street_feed(read_feed_tables(spark, data_dir)))


def crime_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crime_hot_spots(_ds(spark, data_dir))


def shared_folder_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids shared between the folders of each upload, estimated from a saved sketch per folder."""
    path = work_dir(spark, "folder-sketches")
    for feed in FD.projected_feeds(read_feed_tables(spark, data_dir), with_pairing=False):
        O.save_folder_sketches(feed, path)
    return O.shared_folder_ids(spark, path)


def crime_types_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.crime_types_together(_ds(spark, data_dir))


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier store with the newest outcomes, its gaps filled, and the incidents it lacked."""
    path = _seeded_store(spark, data_dir, "refresh_store")
    return S.refresh_store(spark, path, latest_outcome_per_incident(spark, data_dir), f"{path}-refreshed")[0]


def outcomes_by_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.outcomes_by_crime_type(_ds(spark, data_dir))


def crime_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.crime_map_points(_ds(spark, data_dir))


def scan_csv_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a tree of raw street and outcomes CSV files, both feeds stacked by column name."""
    return CT.scan_csv_tree(read_table(spark, data_dir, "csv_files"))


def extract_csv_tree(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The structured dataset of a tree of raw CSV files: those of the folder ``root``, else those of the table ``csv_files``."""
    files = CT.read_file_tree(spark, root) if root else read_table(spark, data_dir, "csv_files")
    return extract_to_csv(spark, CT.read_csv_tree(files), work_dir(spark, "extract_csv_tree"))
