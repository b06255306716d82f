"""Matching outcomes to incidents while both feeds stream in.

Outcomes are often filed months after their incident, in another folder. Both
feeds are joined as streams on the incident's id and district. Spark keeps a row
waiting until no partner can come any more, and then gives it without one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatline.sources.files import path_exists
from beatline.streaming.structured import CATCH_UP

#: What lands of each feed: projected rows, with the upload time of their file.
STREET_LANDING_SCHEMA = "crimeID string, districtName string, crimeType string, status string, street_published timestamp"
OUTCOMES_LANDING_SCHEMA = "crimeID string, districtName string, outcome string, outcome_published timestamp"
MATCH_COLUMNS = ("crimeID", "districtName", "crimeType", "status", "street_published", "outcome", "outcome_published")
#: The upload time of the row that ends a feed.
END = dt.datetime(9999, 1, 1)


def street_arrivals(street: DataFrame) -> DataFrame:
    """Projected street rows with ``modified_at``, as they land for the match; rows without an id are left out."""
    rows = street.where("crimeID is not null")
    return rows.select("crimeID", "districtName", "crimeType", F.col("lastOutcome").alias("status"), F.col("modified_at").alias("street_published"))


def outcome_arrivals(outcomes: DataFrame) -> DataFrame:
    """Projected outcome rows with ``modified_at``, as they land for the match; rows without an id are left out."""
    rows = outcomes.where("crimeID is not null")
    return rows.select("crimeID", "districtName", F.col("lastOutcome").alias("outcome"), F.col("modified_at").alias("outcome_published"))


def end_feeds(spark: SparkSession, landing_path: str) -> None:
    """Land a last row in both feeds. Rows still waiting then count as unmatched, and nothing more can be matched."""
    for name, schema, time in (("street", STREET_LANDING_SCHEMA, "street_published"), ("outcomes", OUTCOMES_LANDING_SCHEMA, "outcome_published")):
        last = spark.createDataFrame([(END,)], f"{time} timestamp")
        empty = spark.createDataFrame([], schema)
        empty.unionByName(last, allowMissingColumns=True).write.mode("append").parquet(f"{landing_path}/{name}")


def match_feeds(street: DataFrame, outcomes: DataFrame, within_days: int = 180, late_days: int = 30) -> DataFrame:
    """Pairs of an incident's street and outcome rows, and the rows of either feed that found no partner.

    Two rows match if id and district are equal and their files were uploaded at most ``within_days``
    days apart in the session's time zone, in either direction. Uploads may arrive up to ``late_days`` out of order.
    """
    s = street.withWatermark("street_published", f"{late_days} days").alias("s")
    o = outcomes.withWatermark("outcome_published", f"{late_days} days").alias("o")
    apart = F.expr(f"interval {within_days} days")
    near = (F.col("street_published") >= F.col("outcome_published") - apart) & (F.col("street_published") <= F.col("outcome_published") + apart)
    same = (F.col("s.crimeID") == F.col("o.crimeID")) & (F.col("s.districtName") == F.col("o.districtName"))
    both = [F.coalesce(f"s.{c}", f"o.{c}").alias(c) for c in ("crimeID", "districtName")]
    return s.join(o, same & near, "full_outer").select(*both, *MATCH_COLUMNS[2:])


def start_match_outcomes(spark: SparkSession, landing_path: str, out_path: str, checkpoint: str, trigger: dict | None = None, **options) -> StreamingQuery:
    """Match the feeds landing in ``street`` and ``outcomes`` under ``landing_path``; see ``match_feeds`` for ``options``.

    Rows are written once they are final, each exactly once across restarts.
    """
    street = spark.readStream.schema(STREET_LANDING_SCHEMA).parquet(f"{landing_path}/street")
    outcomes = spark.readStream.schema(OUTCOMES_LANDING_SCHEMA).parquet(f"{landing_path}/outcomes")
    return (
        match_feeds(street, outcomes, **options)
        .writeStream.queryName("match_outcomes")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def matched_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """The distinct rows written so far."""
    schema = f"crimeID string, districtName string, {STREET_LANDING_SCHEMA.split(', ', 2)[2]}, {OUTCOMES_LANDING_SCHEMA.split(', ', 2)[2]}"
    if not path_exists(spark, f"{out_path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_path).where("crimeID is not null").distinct()


def late_rows(spark: SparkSession, landing_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """After both feeds have ended: the street and outcome rows that came too late to be matched.

    Every other row is in the result, with a partner or without.
    """
    result = matched_outcomes(spark, out_path)
    late = []
    for name, schema, time in (("street", STREET_LANDING_SCHEMA, "street_published"), ("outcomes", OUTCOMES_LANDING_SCHEMA, "outcome_published")):
        rows = spark.read.schema(schema).parquet(f"{landing_path}/{name}").where("crimeID is not null").distinct()
        seen = result.where(F.col(time).isNotNull()).select(*(F.col(c).alias(f"seen_{c}") for c in rows.columns))
        late.append(rows.join(seen, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in rows.columns], "left_anti"))
    return late[0], late[1]
