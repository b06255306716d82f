"""Extract mode: the upload tree's feeds to the saved structured dataset.

``build_structured`` is one lazy plan: the file listing is classified and
grouped (one row per file), joined once to each record table on ``file_id``,
and the projected feeds are reconciled (see ``beatline.operators.reconcile``).
Shuffles: the listing join (a broadcast when the listing is small) and the
gathering of each incident's rows, which combines repeated lines per partition
before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.operators.feeds import projected_feeds, require_complete_headers
from beatline.operators.reconcile import distinct_rows, matched_distinct, reconcile, rows_that_count
from beatline.sources.csv_files import read_structured_csv, write_structured_csv
from beatline.sources.tables import FeedTables


def build_structured(tables: FeedTables, check_headers: bool = False, exclude_files: DataFrame | None = None) -> DataFrame:
    """The deduplicated six-column incident dataset of an upload tree.

    Files that are neither street nor outcomes files are ignored. A feed file
    whose header lacks a column contributes its rows with that column null;
    with ``check_headers`` such a file raises an error naming file and column
    instead (a check over the file listing only). ``validate_feed_headers``
    lists such files, and the header-validation stream quarantines them.
    ``exclude_files`` (frame with ``file_id``) leaves quarantined files out.
    """
    if exclude_files is not None:
        tables = tables.without_files(exclude_files)
    if check_headers:
        require_complete_headers(tables.files)
    street, outcomes = projected_feeds(tables)
    return reconcile(street, outcomes)


def reconcile_feeds(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The structured dataset from feeds already projected, such as feeds that come from another system.

    ``street``: sourceDir, crimeID, districtName, latitude, longitude,
    crimeType, lastOutcome; ``outcomes``: the same without crimeType.
    """
    return distinct_rows(matched_distinct(*rows_that_count(street, outcomes)))


def extract_to_csv(spark: SparkSession, tables: FeedTables, output_path: str, check_headers: bool = True) -> DataFrame:
    """Build the dataset, save it as CSV under ``output_path``, replacing an earlier save, and return the saved rows.

    A street or outcomes file whose header lacks a required column is an error, unless ``check_headers`` is off.
    Reading the saved folder back cuts the lineage: later analysis starts from
    the written files instead of recomputing the reconciliation.
    """
    write_structured_csv(build_structured(tables, check_headers=check_headers), output_path)
    return read_structured_csv(spark, output_path)
