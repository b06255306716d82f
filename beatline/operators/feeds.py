"""File classification, feed scans and projections.

A *group* is one district's files in one folder, ``(sourceDir, districtName)``;
it is the unit the two feeds are reconciled in. Everything about files is
computed on the file listing (one row per file), so the large record tables
are joined to it exactly once, on ``file_id``. Spark decides at runtime, from
the listing's measured size, whether that join broadcasts the listing or
shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions import (
    district_from_filename,
    district_slug,
    feed_of_file,
    kind_from_filename,
    null_if_missing,
    parse_double,
)
from beatline.schema import FEED_KINDS, OUTCOME_RECORD_COLUMNS, REQUIRED_HEADERS, STREET_RECORD_COLUMNS
from beatline.sources.tables import FeedTables


def classify_files(files: DataFrame) -> DataFrame:
    """Add kind, feed, slug and districtName to each uploaded file.

    ``feed`` is 'street' or 'outcomes' for well-formed feed files and null for
    every other file, which the extract then ignores.
    """
    name = F.col("file_name")
    return files.select(
        "*",
        kind_from_filename(name).alias("fileType"),
        feed_of_file(name).alias("feed"),
        district_slug(name).alias("slug"),
        district_from_filename(name).alias("districtName"),
    )


def rows_per_file(tables: FeedTables) -> DataFrame:
    """Row count per file_id over both record tables (map-side combined per partition)."""
    counts = tables.street.groupBy("file_id").count().unionByName(tables.outcomes.groupBy("file_id").count())
    return counts.groupBy("file_id").agg(F.sum("count").alias("rows"))


def route_by_kind(tables: FeedTables) -> DataFrame:
    """One row per uploaded file: its kind, the feed its rows go to (or null) and its row count."""
    counts = rows_per_file(tables)
    files = classify_files(tables.files)
    return files.join(counts, "file_id", "left").select(
        "file_id",
        "fileType",
        # Routing looks at the kind alone; the extract further requires a
        # well-formed '<a>-<b>-<slug>-<kind>.csv' name.
        F.when(F.col("fileType").isin(*FEED_KINDS), F.col("fileType")).alias("feed"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Uploaded files the extract ignores: not named like a street or outcomes file."""
    classified = classify_files(files)
    return classified.where(F.col("feed").isNull()).select("file_id", "folder", "file_name", F.col("fileType").alias("kind"))


def validate_feed_headers(files: DataFrame) -> DataFrame:
    """One row per feed file and required column its header lacks; a null header lacks them all."""
    classified = classify_files(files).where(F.col("feed").isNotNull())
    required = F.when(F.col("feed") == "street", F.array(*[F.lit(c) for c in REQUIRED_HEADERS["street"]])).otherwise(
        F.array(*[F.lit(c) for c in REQUIRED_HEADERS["outcomes"]])
    )
    missing = F.filter(required, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))
    return classified.select("file_id", "folder", "file_name", F.explode(missing).alias("missing_column"))


def _feed_files_with_rows(tables: FeedTables) -> DataFrame:
    """Feed files flagged ``has_rows`` when they contribute at least one row to their feed's table.

    Only the record tables' file_id column is read, and it is collapsed per
    partition before any shuffle.
    """
    files = classify_files(tables.files).where(F.col("feed").isNotNull())
    with_rows = (
        tables.street.select("file_id").distinct().withColumn("feed", F.lit("street"))
        .unionByName(tables.outcomes.select("file_id").distinct().withColumn("feed", F.lit("outcomes")))
        .withColumn("has_rows", F.lit(True))
    )
    return files.join(with_rows, ["file_id", "feed"], "left").withColumn("has_rows", F.coalesce("has_rows", F.lit(False)))


def feed_manifest(tables: FeedTables) -> DataFrame:
    """One row per (folder, districtName) with feed files: which feeds have rows, and whether it is paired.

    Header-only files count as absent. District names compare exactly, so a
    slug contained in another is its own group.
    """
    files = _feed_files_with_rows(tables)
    groups = files.groupBy("folder", "districtName").agg(
        F.bool_or((F.col("feed") == "street") & F.col("has_rows")).alias("has_street"),
        F.bool_or((F.col("feed") == "outcomes") & F.col("has_rows")).alias("has_outcomes"),
    )
    return groups.withColumn("paired", F.col("has_street") & F.col("has_outcomes"))


def feed_files_with_groups(tables: FeedTables) -> DataFrame:
    """Feed files with their group's flags; one row per feed file.

    This per-file table is the only thing joined to the record tables.
    """
    return classify_files(tables.files).where(F.col("feed").isNotNull()).join(
        feed_manifest(tables), ["folder", "districtName"], "inner"
    )


def scan_feed_rows(
    records: DataFrame, files: DataFrame, feed: str, columns: tuple[str, ...], extra: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of ``records`` whose file is a ``feed`` file of the classified listing ``files``, with file columns."""
    listing = files.where(F.col("feed") == feed).select("file_id", "folder", "file_name", "districtName", *extra)
    return records.join(listing, "file_id", "inner").select(
        "file_id", "folder", "file_name", "districtName", *columns, *extra
    )


def scan_street_feed(tables: FeedTables) -> DataFrame:
    """Every street file row with its file's folder, name and district; other files' rows left out."""
    return scan_feed_rows(tables.street, classify_files(tables.files), "street", STREET_RECORD_COLUMNS)


def scan_outcomes_feed(tables: FeedTables) -> DataFrame:
    """Every outcomes file row with its file's folder, name and district; other files' rows left out."""
    return scan_feed_rows(tables.outcomes, classify_files(tables.files), "outcomes", OUTCOME_RECORD_COLUMNS)


def project_street(scan: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Street rows as (sourceDir, crimeID, districtName, latitude, longitude, crimeType, lastOutcome) and the columns ``keep``."""
    extra = [*(c for c in ("paired",) if c in scan.columns), *keep]
    return scan.select(
        F.col("folder").alias("sourceDir"),
        null_if_missing("crime_id").alias("crimeID"),
        "districtName",
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
        null_if_missing("crime_type").alias("crimeType"),
        null_if_missing("last_outcome_category").alias("lastOutcome"),
        *extra,
    )


def project_outcomes(scan: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcome rows as (sourceDir, crimeID, districtName, latitude, longitude, lastOutcome) and the columns ``keep``."""
    extra = [*(c for c in ("paired",) if c in scan.columns), *keep]
    return scan.select(
        F.col("folder").alias("sourceDir"),
        null_if_missing("crime_id").alias("crimeID"),
        "districtName",
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
        null_if_missing("outcome_type").alias("lastOutcome"),
        *extra,
    )


def projected_feeds(tables: FeedTables, with_pairing: bool = True) -> tuple[DataFrame, DataFrame]:
    """Both projected feeds; with ``with_pairing`` each row also carries its group's ``paired`` flag.

    The flag comes from the per-file listing, so it costs no extra pass over
    the record tables beyond reading their file_id column.
    """
    files = feed_files_with_groups(tables) if with_pairing else classify_files(tables.files)
    extra = ("paired",) if with_pairing else ()
    street = project_street(scan_feed_rows(tables.street, files, "street", STREET_RECORD_COLUMNS, extra))
    outcomes = project_outcomes(scan_feed_rows(tables.outcomes, files, "outcomes", OUTCOME_RECORD_COLUMNS, extra))
    return street, outcomes


def require_complete_headers(files: DataFrame) -> None:
    """Raise, naming file and column, when a street or outcomes file lacks a required header.

    Runs over the file listing only (one row per file), never the records.
    """
    place = F.struct("folder", "file_name", "missing_column")
    bad = validate_feed_headers(files).agg(F.count("*").alias("n"), F.min(place).alias("first")).first()
    if bad["n"]:
        first = bad["first"]
        raise ValueError(
            f"feed file header incomplete: {first['folder']}/{first['file_name']} lacks the column '{first['missing_column']}'; "
            f"{bad['n']} missing columns in all, which validate_feed_headers lists"
        )
