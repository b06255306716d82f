"""Registers and time series over the feeds and the structured dataset.

Each aggregates by its finest key first, combined within partitions before
any row is shuffled, so a district or incident with very many rows arrives as
a few partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import null_if_missing
from beatline.operators.feeds import classify_files, project_outcomes, project_street, scan_feed_rows
from beatline.schema import OUTCOME_RECORD_COLUMNS, STREET_RECORD_COLUMNS
from beatline.sources.tables import FeedTables


def monthly_counts_by_district(street: DataFrame) -> DataFrame:
    """Street rows and distinct incident ids per district and incident month; months without rows are absent."""
    return street.groupBy("districtName", "month").agg(
        F.count("*").alias("number_of_crimes"), F.count_distinct(null_if_missing("crime_id")).alias("distinct_ids")
    )


def months(month: Column) -> Column:
    """'yyyy-mm' as a number of months; null for other text."""
    return F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 6, 2).try_cast("int")


def outcome_filing_lag(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per district, how many months after the incident its outcomes are filed, and how many an in-folder match misses.

    The lag is null for outcomes without a street row of their id and district in any folder.
    """
    key = ["crime_id", "districtName"]
    in_folder = street.where(null_if_missing("crime_id").isNotNull()).groupBy(*key, "folder").agg(F.min("month").alias("month"))
    incident = in_folder.groupBy(*key).agg(F.min("month").alias("incident_month"))
    filed = outcomes.where(null_if_missing("crime_id").isNotNull()).groupBy(*key, "folder", "month").agg(F.count("*").alias("n"))
    matched = filed.join(incident, key, "left").join(in_folder.select(*key, "folder", F.lit(True).alias("met")), [*key, "folder"], "left")
    lag = (months(F.col("month")) - months(F.col("incident_month"))).alias("lag_months")
    return matched.groupBy("districtName", lag).agg(
        F.sum("n").alias("outcome_rows"), F.sum(F.when(F.col("met"), 0).otherwise(F.col("n"))).alias("missed_rows")
    )


def _rank(*columns: str) -> Column:
    """A struct that sorts the newest file first, then by the columns, ascending with nulls last."""
    return F.struct((-F.unix_micros("modified_at")).alias("age"), *(e for c in columns for e in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))))


def latest_outcome_per_incident(tables: FeedTables) -> DataFrame:
    """One row per incident id with its newest outcome from any folder.

    Place and type come from the incident's first street row, else from its first outcomes
    row. The outcome is that of the latest outcomes month, else the first street status.
    """
    files = classify_files(tables.files)
    street = project_street(scan_feed_rows(tables.street, files, "street", STREET_RECORD_COLUMNS, ("modified_at",)), ("modified_at",))
    outcomes = project_outcomes(scan_feed_rows(tables.outcomes, files, "outcomes", OUTCOME_RECORD_COLUMNS, ("modified_at",)), ("modified_at", "month"))
    place = ("lastOutcome", "districtName", "latitude", "longitude")
    known = F.col("lastOutcome").isNotNull()

    first = _rank("crimeType", *place)
    seen = street.where("crimeID is not null").groupBy("crimeID").agg(F.min(first).alias("street"), F.min(F.when(known, first)).alias("status"))
    first = _rank(*place)
    by_month = outcomes.where("crimeID is not null").groupBy("crimeID", "month").agg(F.min(first).alias("first"), F.min(F.when(known, first)).alias("ended"))
    month = F.when(F.col("ended").isNotNull(), F.col("month"))
    ended = by_month.groupBy("crimeID").agg(F.min("first").alias("filed"), F.max_by("ended", month).alias("ended"))

    def of(column: str) -> Column:
        return F.when(F.col("street").isNotNull(), F.col("street")[column]).otherwise(F.col("filed")[column]).alias(column)

    return seen.join(ended, "crimeID", "full").select(
        "crimeID", of("districtName"), of("latitude"), of("longitude"), F.col("street.crimeType").alias("crimeType"),
        F.coalesce("ended.lastOutcome", "status.lastOutcome").alias("lastOutcome"),
    )


def stale_statuses(tables: FeedTables, dataset: DataFrame) -> DataFrame:
    """Statuses of incidents that archive folders republish with another status, and which of them ``dataset`` keeps."""
    scan = scan_feed_rows(tables.street, classify_files(tables.files), "street", STREET_RECORD_COLUMNS, ("modified_at",))
    archived = F.array_contains(F.split("sourceDir", "/"), "archive")
    incident = ["crimeID", "districtName"]
    statuses = project_street(scan, ("modified_at",)).where("crimeID is not null").groupBy(*incident, F.col("lastOutcome").alias("status")).agg(
        F.bool_or(archived).alias("in_archive"), F.bool_or(~archived).alias("in_other"), F.max("modified_at").alias("last_published")
    )
    changed = statuses.groupBy(*incident).agg(F.count("*").alias("n"), F.bool_or("in_archive").alias("a"), F.bool_or("in_other").alias("o"))
    stale = statuses.join(changed.where("n > 1 and a and o").select(*incident), incident)
    kept = dataset.select(F.col("crimeID").alias("id"), F.col("districtName").alias("district"), "lastOutcome").distinct().withColumn("kept", F.lit(True))
    same = (F.col("crimeID") == F.col("id")) & (F.col("districtName") == F.col("district")) & F.col("status").eqNullSafe(F.col("lastOutcome"))
    return stale.join(kept, same, "left").select(
        *incident, "status", "in_archive", "in_other", "last_published", F.coalesce("kept", F.lit(False)).alias("kept")
    )


def outcomes_by_crime_type(ds: DataFrame) -> DataFrame:
    """For each crime type, the rows and the share of each last outcome; open cases have a null outcome."""
    counts = ds.where("crimeType is not null").groupBy("crimeType", "lastOutcome").agg(F.count("*").alias("number_of_crimes"))
    whole = F.sum("number_of_crimes").over(Window.partitionBy("crimeType"))
    return counts.withColumn("share", F.col("number_of_crimes") / whole)


def crime_map_points(ds: DataFrame) -> DataFrame:
    """Per map point its rows and its most common crime type, ties going to the smallest name."""
    # Adding zero turns -0.0 into 0.0.
    at = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]
    typed = ds.where("latitude is not null and longitude is not null").groupBy(*at, "crimeType").agg(F.count("*").alias("n"))
    most = F.min(F.when(F.col("crimeType").isNotNull(), F.struct((-F.col("n")).alias("n"), "crimeType")))
    return typed.groupBy("latitude", "longitude").agg(F.sum("n").alias("number_of_crimes"), most["crimeType"].alias("most_common_type"))
