"""Reconciliation of the street and outcomes feeds into the structured dataset.

Inputs are projected feeds: street rows (sourceDir, crimeID, districtName,
latitude, longitude, crimeType, lastOutcome) and outcome rows (the same
without crimeType). The plan:

1. Rows without an incident id are kept only where their group is unpaired.
2. All rows left are gathered by incident, district and coordinates, null
   coordinates matching, as sets of distinct rows, so repeated lines never
   multiply. Within each folder the two feeds' rows then pair up. A group
   holding one feed only finds no partner, and neither does a row without an
   id, so these pass through with no branch, and each feed is read once.
3. The result is made distinct over the six output columns. Equal rows lie
   together since step 2, so that is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.functions import resolve_outcome
from beatline.schema import GROUP_KEYS, JOIN_KEYS, STRUCTURED_COLUMNS

_TAGGED_COLUMNS = ("feed", "sourceDir", "crimeID", "districtName", "latitude", "longitude", "crimeType", "lastOutcome")


def rows_that_count(street: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both feeds that enter the dataset, for feeds that do not carry the ``paired`` flag.

    Rows with an incident id always do, so only those without one are compared with the groups that hold one feed.
    """
    groups = (
        street.select(*GROUP_KEYS, F.lit(True).alias("s"), F.lit(False).alias("o"))
        .unionByName(outcomes.select(*GROUP_KEYS, F.lit(False).alias("s"), F.lit(True).alias("o")))
        .groupBy(*GROUP_KEYS)
        .agg((F.bool_or("s") & F.bool_or("o")).alias("paired"))
        .where(~F.col("paired"))
    )
    has_id = F.col("crimeID").isNotNull()
    street, outcomes = (
        feed.where(has_id).unionByName(feed.where(~has_id).distinct().join(groups, list(GROUP_KEYS), "left_semi").select(*feed.columns)) for feed in (street, outcomes)
    )
    return street, outcomes


def union_feeds_by_name(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Street rows tagged 'street' stacked with outcome rows tagged 'outcomes', by column name.

    Outcome rows get a null crimeType; extra columns present on both sides
    (such as ``paired``) are kept.
    """
    return street.withColumn("feed", F.lit("street")).unionByName(
        outcomes.withColumn("feed", F.lit("outcomes")), allowMissingColumns=True
    )


def _tagged(df: DataFrame) -> DataFrame:
    return df.select(*_TAGGED_COLUMNS)


def unpaired_rows(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows of groups where only one feed has data, unjoined and unfiltered (ids or not)."""
    both = union_feeds_by_name(street, outcomes)
    return _tagged(both.where(~F.col("paired")))


def drop_missing_id(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rows of paired groups that carry an incident id; rows of unpaired groups are not returned."""
    both = union_feeds_by_name(street, outcomes)
    return _tagged(both.where(F.col("paired") & F.col("crimeID").isNotNull()))


def select_canonical(df: DataFrame) -> DataFrame:
    """Exactly the six output columns in their fixed order."""
    return df.select(*STRUCTURED_COLUMNS)


def join_feeds(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Many-to-many full outer equi-join of the two feeds, null keys matching.

    Keys: sourceDir, districtName, crimeID, latitude, longitude. Every pair of
    rows with equal keys forms a row and every row without a partner forms a
    row alone; repeated inputs multiply. Key columns come from whichever side
    is present.
    """
    s = street.select(
        *[F.col(k).alias(f"s_{k}") for k in JOIN_KEYS],
        "crimeType",
        F.col("lastOutcome").alias("street_outcome"),
        F.lit(True).alias("in_street"),
    )
    o = outcomes.select(
        *[F.col(k).alias(f"o_{k}") for k in JOIN_KEYS],
        F.col("lastOutcome").alias("outcomes_outcome"),
        F.lit(True).alias("in_outcomes"),
    )
    condition = [s[f"s_{k}"].eqNullSafe(o[f"o_{k}"]) for k in JOIN_KEYS]
    joined = s.join(o, condition, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"s_{k}"), F.col(f"o_{k}")).alias(k) for k in JOIN_KEYS],
        "crimeType",
        "street_outcome",
        "outcomes_outcome",
        F.coalesce("in_street", F.lit(False)).alias("in_street"),
        F.coalesce("in_outcomes", F.lit(False)).alias("in_outcomes"),
    )


def resolve_joined_outcome(joined: DataFrame) -> DataFrame:
    """Joined rows with one lastOutcome: the outcomes feed's value when present, else the street feed's."""
    return joined.select(
        "sourceDir", "districtName", "crimeID", "latitude", "longitude", "crimeType",
        resolve_outcome("outcomes_outcome", "street_outcome").alias("lastOutcome"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct six-column row once; nulls compare equal and doubles by value."""
    return select_canonical(df).distinct()


def matched_distinct(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows ``resolve_joined_outcome(join_feeds(street, outcomes))`` gives; within a folder, few repeats remain.

    Rows of both feeds are gathered by incident, district and place, as sets, so repeated lines
    combine before they are shuffled. All that follows, a distinct over the six columns
    included, finds its rows together and needs no further shuffle. A null folder, district
    or crimeID matches nothing.
    """
    incident = ("crimeID", "districtName", "latitude", "longitude")
    values = ("sourceDir", "in_street", "crimeType", "lastOutcome")
    rows = street.withColumn("in_street", F.lit(True)).select(*incident, *values).unionByName(
        outcomes.withColumns({"in_street": F.lit(False), "crimeType": F.lit(None).cast("string")}).select(*incident, *values)
    )
    gathered = rows.groupBy(*incident).agg(F.collect_set(F.struct(*values)).alias("rows"))
    each = gathered.select(*incident, F.explode("rows").alias("row")).select(*incident, "row.*")
    in_street = F.col("in_street")
    # Rows that match nothing are kept apart by their feed.
    alone = F.when(F.col("sourceDir").isNull() | F.col("districtName").isNull() | F.col("crimeID").isNull(), in_street)
    sides = each.groupBy("sourceDir", *incident, alone.alias("alone")).agg(
        F.collect_set(F.when(in_street, F.struct("crimeType", "lastOutcome"))).alias("s_values"),
        F.collect_set(F.when(~in_street, F.struct("lastOutcome"))).alias("o_values"),
    )
    pairs = sides.select("sourceDir", *incident, F.explode_outer("s_values").alias("sv"), "o_values").select("*", F.explode_outer("o_values").alias("ov"))
    return pairs.select(
        "sourceDir", *incident, F.col("sv.crimeType").alias("crimeType"), resolve_outcome(F.col("ov.lastOutcome"), F.col("sv.lastOutcome")).alias("lastOutcome")
    )


def reconcile(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The structured dataset from projected feeds that carry the ``paired`` flag."""
    kept = F.col("crimeID").isNotNull() | ~F.col("paired")
    return distinct_rows(matched_distinct(street.where(kept), outcomes.where(kept)))
