"""Diagnostics that explain why the reconciliation gives the rows it gives.

Each works on projected feeds. Each aggregates in two steps: first by its
finest key, combined within each partition before any row is shuffled, so an
incident or group holding a large share of the rows reaches the shuffle as a
handful of partial counts; then by the coarser key over that much smaller
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _id_rows(street: DataFrame, outcomes: DataFrame, columns: list[str]) -> DataFrame:
    s = street.where(F.col("crimeID").isNotNull()).select(*columns, F.lit(1).alias("s"), F.lit(0).alias("o"))
    o = outcomes.where(F.col("crimeID").isNotNull()).select(*columns, F.lit(0).alias("s"), F.lit(1).alias("o"))
    return s.unionByName(o)


def coordinate_mismatches(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Incidents in both feeds of a folder whose street and outcome rows never agree on coordinates.

    One row per (sourceDir, districtName, crimeID) with rows in both feeds but
    no street and outcome row with equal latitude and longitude (null equal to
    null), with each feed's row count.
    """
    key = ["sourceDir", "districtName", "crimeID"]
    rows = _id_rows(street, outcomes, key + ["latitude", "longitude"])
    per_point = rows.groupBy(*key, "latitude", "longitude").agg(F.sum("s").alias("s"), F.sum("o").alias("o"))
    per_incident = per_point.groupBy(*key).agg(
        F.sum("s").cast("bigint").alias("street_rows"),
        F.sum("o").cast("bigint").alias("outcome_rows"),
        F.bool_or((F.col("s") > 0) & (F.col("o") > 0)).alias("matched"),
    )
    return per_incident.where((F.col("street_rows") > 0) & (F.col("outcome_rows") > 0) & ~F.col("matched")).drop("matched")


def cross_folder_outcomes(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes filed in another folder than their incident's street row.

    One row per (crimeID, districtName, sourceDir of an outcome row) with no
    street row of that id and district in that folder but some in another:
    outcome_rows counts that triple's outcome rows, street_folders the other
    folders holding its street rows.
    """
    pair = ["crimeID", "districtName"]
    rows = _id_rows(street, outcomes, pair + ["sourceDir"])
    per_folder = rows.groupBy(*pair, "sourceDir").agg(F.sum("s").alias("s"), F.sum("o").alias("o"))
    # An incident has one row per folder here, so the window stays small.
    street_folders = F.sum(F.when(F.col("s") > 0, 1).otherwise(0)).over(Window.partitionBy(*pair))
    counted = per_folder.withColumn("street_folders", street_folders)
    return counted.where("o > 0 and s = 0 and street_folders > 0").select(
        *pair, "sourceDir", F.col("o").cast("bigint").alias("outcome_rows"), F.col("street_folders").cast("bigint").alias("street_folders")
    )


def id_less_rows_dropped(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per paired group with id-less rows: how many such rows each feed loses to the reconciliation."""
    s = street.where(F.col("paired") & F.col("crimeID").isNull()).select("sourceDir", "districtName", F.lit(1).alias("s"), F.lit(0).alias("o"))
    o = outcomes.where(F.col("paired") & F.col("crimeID").isNull()).select("sourceDir", "districtName", F.lit(0).alias("s"), F.lit(1).alias("o"))
    return s.unionByName(o).groupBy("sourceDir", "districtName").agg(
        F.sum("s").cast("bigint").alias("street_dropped"), F.sum("o").cast("bigint").alias("outcomes_dropped")
    )
