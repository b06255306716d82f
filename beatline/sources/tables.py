"""Readers for the upload listing, the feed record tables and saved datasets.

The upload tree arrives as three tables: ``feed_files`` lists every uploaded
file (folder, name, CSV header), and ``street_records`` / ``outcome_records``
hold each data line of a street or outcomes file, bound by header name and
keyed by ``file_id``. The keyed store and a saved structured dataset come as
``stored_crimes`` and ``structured_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions import null_if_missing, parse_double
from beatline.schema import STORE_COLUMNS, STRUCTURED_TEXT_COLUMNS


@dataclass(frozen=True)
class FeedTables:
    """The three tables describing an upload tree."""

    files: DataFrame
    street: DataFrame
    outcomes: DataFrame

    def without_files(self, drop: DataFrame) -> "FeedTables":
        """Leave out the files listed in ``drop`` (a frame with ``file_id``), e.g. quarantined ones."""
        ids = drop.select("file_id")
        return FeedTables(
            files=self.files.join(ids, "file_id", "left_anti"),
            street=self.street.join(ids, "file_id", "left_anti"),
            outcomes=self.outcomes.join(ids, "file_id", "left_anti"),
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed_tables(spark: SparkSession, data_dir: str) -> FeedTables:
    """Read the upload listing and both record tables from a folder of Parquet tables."""
    return FeedTables(
        files=read_table(spark, data_dir, "feed_files"),
        street=read_table(spark, data_dir, "street_records"),
        outcomes=read_table(spark, data_dir, "outcome_records"),
    )


def parse_structured(raw: DataFrame) -> DataFrame:
    """Type a structured dataset held as text.

    Missing spellings become null, coordinates become doubles (text that is not
    a number gives null) and other text is kept exactly. Columns are renamed to
    the dataset's names: crimeID, districtName, latitude, longitude, crimeType,
    lastOutcome.
    """
    c = {name: F.col(name) for name in STRUCTURED_TEXT_COLUMNS}
    return raw.select(
        null_if_missing(c["crime_id"]).alias("crimeID"),
        null_if_missing(c["district_name"]).alias("districtName"),
        parse_double(c["latitude"]).alias("latitude"),
        parse_double(c["longitude"]).alias("longitude"),
        null_if_missing(c["crime_type"]).alias("crimeType"),
        null_if_missing(c["last_outcome"]).alias("lastOutcome"),
    )


def read_structured_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved structured dataset of a data folder, typed (see ``parse_structured``)."""
    return parse_structured(read_table(spark, data_dir, "structured_rows"))


def read_stored_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store's rows as stored, all seven text columns."""
    df = read_table(spark, data_dir, "stored_crimes")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in STORE_COLUMNS])
