"""Frequency analytics over a structured incident dataset.

All questions derive from one aggregation, rows per (districtName, crimeType)
keeping null keys, which Spark combines per partition before it shuffles. Its
result holds one row per observed district and type, a set that stays fixed
as the data grows, so the sorts, windows and top-1 picks after it run on a
few hundred rows. Counts are of rows, not distinct incidents: an incident with
several outcomes counts once per outcome row.

Ties always go to the smallest label in binary string order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import lower_case, title_case
from beatline.session import checkpoint_root

N = "number_of_crimes"


def district_type_counts(ds: DataFrame) -> DataFrame:
    """Rows per (districtName, crimeType), null keys kept: the base of every question.

    ``ds`` may also be such a count itself, as ``share_counts`` gives; it is returned as it is.
    """
    if N in ds.columns:
        return ds
    return ds.groupBy("districtName", "crimeType").agg(F.count(F.lit(1)).alias(N))


def share_counts(ds: DataFrame) -> DataFrame:
    """``district_type_counts(ds)``, computed once and kept in the shared checkpoint folder.

    Jobs that answer several questions call this first and ask the counts instead of
    the data, which is then scanned once. The table holds one row per observed
    district and type, and belongs to this call alone: data that changes later is counted anew.
    """
    if N in ds.columns:
        return ds
    checkpoint_root(ds.sparkSession)
    return district_type_counts(ds).checkpoint()


def count_by_district(ds: DataFrame) -> DataFrame:
    """Rows per non-null district, untyped rows included."""
    counts = district_type_counts(ds).where(F.col("districtName").isNotNull())
    return counts.groupBy("districtName").agg(F.sum(N).cast("bigint").alias(N))


def count_by_type(ds: DataFrame) -> DataFrame:
    """Rows per non-null crime type across all districts."""
    counts = district_type_counts(ds).where(F.col("crimeType").isNotNull())
    return counts.groupBy("crimeType").agg(F.sum(N).cast("bigint").alias(N))


def count_by_district_type(ds: DataFrame) -> DataFrame:
    """Rows per observed (district, type) pair, both non-null; no zero cells."""
    counts = district_type_counts(ds)
    return counts.where(F.col("districtName").isNotNull() & F.col("crimeType").isNotNull())


def top_district(ds: DataFrame) -> DataFrame:
    """The district with the most rows (ties to the smallest name), with its display label; no row on empty input."""
    return top_district_from_counts(district_type_counts(ds))


def top_district_from_counts(counts: DataFrame) -> DataFrame:
    """``top_district`` over a (districtName, crimeType, number_of_crimes) table."""
    per_district = counts.where(F.col("districtName").isNotNull()).groupBy("districtName").agg(
        F.sum(N).cast("bigint").alias(N)
    )
    top = per_district.orderBy(F.col(N).desc(), F.col("districtName").asc()).limit(1)
    return top.select("districtName", title_case("districtName").alias("label"), N)


def _top_district_key(counts: DataFrame) -> DataFrame:
    # At most one row (limit 1), so broadcasting it is always safe.
    return F.broadcast(top_district_from_counts(counts).select("districtName"))


def rows_of_top_district(ds: DataFrame) -> DataFrame:
    """All rows of the busiest district, repeats kept: a broadcast semi-join against a one-row key."""
    return ds.join(_top_district_key(district_type_counts(ds)), "districtName", "left_semi").select(*ds.columns)


def _typed(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("districtName").isNotNull() & F.col("crimeType").isNotNull())


def count_types_in_top_district(ds: DataFrame) -> DataFrame:
    """Rows per crime type inside the busiest district."""
    counts = district_type_counts(ds)
    return _typed(counts).join(_top_district_key(counts), "districtName", "left_semi").select("crimeType", N)


def _extreme_rows(counts: DataFrame, label: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows 'most' and 'least' of a (label, count) table, ties to the smallest label; none on empty input.

    ``carry`` names columns that hold one value over the whole table (such as
    the district of a one-district table); they are kept on both rows.
    """
    picked = counts.agg(
        F.min(F.struct((-F.col(N)).alias("k"), F.col(label).alias("label"))).alias("most"),
        F.min(F.struct(F.col(N).alias("k"), F.col(label).alias("label"))).alias("least"),
        *[F.max(c).alias(c) for c in carry],
    )
    kept = [F.col(c).alias(c) for c in carry]
    rows = picked.select(
        F.explode(
            F.array(
                F.struct(F.lit("most").alias("extreme"), *kept, F.col("most.label").alias(label), (-F.col("most.k")).alias(N)),
                F.struct(F.lit("least").alias("extreme"), *kept, F.col("least.label").alias(label), F.col("least.k").alias(N)),
            )
        ).alias("r")
    ).select("r.*")
    return rows.where(F.col(label).isNotNull())


def type_extremes(ds: DataFrame) -> DataFrame:
    """The most and the least common crime type overall."""
    return type_extremes_from_counts(district_type_counts(ds))


def type_extremes_from_counts(counts: DataFrame) -> DataFrame:
    """``type_extremes`` over a (districtName, crimeType, number_of_crimes) table."""
    per_type = counts.where(F.col("crimeType").isNotNull()).groupBy("crimeType").agg(F.sum(N).cast("bigint").alias(N))
    return _extreme_rows(per_type, "crimeType").select("extreme", "crimeType", F.col(N).cast("bigint").alias(N))


def top_district_type_extremes(ds: DataFrame) -> DataFrame:
    """The most and the least common crime type inside the busiest district."""
    return top_district_type_extremes_from_counts(district_type_counts(ds))


def top_district_type_extremes_from_counts(counts: DataFrame) -> DataFrame:
    """``top_district_type_extremes`` over a (districtName, crimeType, number_of_crimes) table."""
    in_top = _typed(counts).join(_top_district_key(counts), "districtName", "left_semi")
    return _extreme_rows(in_top.select("districtName", "crimeType", N), "crimeType", carry=("districtName",)).select(
        "extreme", "districtName", "crimeType", F.col(N).cast("bigint").alias(N)
    )


def district_column_max(ds: DataFrame) -> DataFrame:
    """Per district, the greatest type and, independently, the greatest type count (the column-wise table)."""
    return count_by_district_type(ds).groupBy("districtName").agg(
        F.max("crimeType").alias("crimeType"), F.max(N).alias(N)
    )


def district_column_min(ds: DataFrame) -> DataFrame:
    """Per district, the least type and, independently, the least type count (the column-wise table)."""
    return count_by_district_type(ds).groupBy("districtName").agg(
        F.min("crimeType").alias("crimeType"), F.min(N).alias(N)
    )


def _first_per_district(counts: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("districtName").orderBy(*order)
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def most_common_type_per_district(ds: DataFrame) -> DataFrame:
    """Each district's most frequent type with that type's own count; ties to the smallest type."""
    counts = count_by_district_type(ds)
    return _first_per_district(counts, [F.col(N).desc(), F.col("crimeType").asc()]).select("districtName", "crimeType", N)


def least_common_type_per_district(ds: DataFrame) -> DataFrame:
    """Each district's least frequent observed type with its count; ties to the smallest type."""
    counts = count_by_district_type(ds)
    return _first_per_district(counts, [F.col(N).asc(), F.col("crimeType").asc()]).select("districtName", "crimeType", N)


def district_report(ds: DataFrame) -> DataFrame:
    """Per district with a typed row: display name, total rows and most and least common types with counts."""
    ds = share_counts(ds)
    most = most_common_type_per_district(ds).select(
        "districtName", F.col("crimeType").alias("most_common_type"), F.col(N).alias("most_common_count")
    )
    least = least_common_type_per_district(ds).select(
        "districtName", F.col("crimeType").alias("least_common_type"), F.col(N).alias("least_common_count")
    )
    totals = count_by_district(ds).select("districtName", F.col(N).alias("total"))
    return (
        most.join(least, "districtName")
        .join(totals, "districtName")
        .select(
            "districtName",
            title_case("districtName").alias("district"),
            "total",
            "most_common_type",
            "most_common_count",
            "least_common_type",
            "least_common_count",
        )
    )


def _positioned(df: DataFrame, order: list[Column]) -> DataFrame:
    # One row per district or type: a set the data keeps fixed, so a single
    # ordered partition is small at any scale.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def chart_series(ds: DataFrame, chart: str) -> DataFrame:
    """One bar chart's data, in ascending count order: chart 'district' or chart 'type'."""
    if chart == "district":
        counts = count_by_district(ds).select(
            F.col("districtName").alias("_key"), title_case("districtName").alias("label"), N
        )
    elif chart == "type":
        counts = count_by_type(ds).select(F.col("crimeType").alias("_key"), F.col("crimeType").alias("label"), N)
    else:
        raise ValueError(f"unknown chart {chart!r}; expected 'district' or 'type'")
    positioned = _positioned(counts, [F.col(N).asc(), F.col("_key").asc()])
    return positioned.select(F.lit(chart).alias("chart"), "position", "label", N)


def chart_data(ds: DataFrame) -> DataFrame:
    """The data behind both bar charts: rows per district and rows per crime type, ascending."""
    ds = share_counts(ds)
    return chart_series(ds, "district").unionByName(chart_series(ds, "type"))


def rank_district_extremes(ds: DataFrame) -> DataFrame:
    """The column-wise max and min tables, each ordered by count descending, ties by district name."""
    ds = share_counts(ds)
    order = [F.col(N).desc(), F.col("districtName").asc()]
    tables = [("max", district_column_max(ds)), ("min", district_column_min(ds))]
    ranked = [
        _positioned(t, order).select(F.lit(name).alias("table"), "position", "districtName", "crimeType", N)
        for name, t in tables
    ]
    return ranked[0].unionByName(ranked[1])


def insights(ds: DataFrame) -> DataFrame:
    """The five headline findings as (finding, label, number_of_crimes).

    'top_district' (title-cased), 'top_district_most_common_type',
    'top_district_least_common_type', 'most_common_type', 'least_common_type'.
    A finding with no typed rows is absent.
    """
    return insights_from_counts(share_counts(ds))


def insights_from_counts(counts: DataFrame) -> DataFrame:
    """The five findings from a (districtName, crimeType, number_of_crimes) table, null keys included.

    Every finding derives from the same counts, so the data is aggregated once
    and the rest works on one row per observed district and type.
    """
    top = top_district_from_counts(counts).select(F.lit("top_district").alias("finding"), "label", N)
    in_top = top_district_type_extremes_from_counts(counts).select(
        F.concat(F.lit("top_district_"), F.col("extreme"), F.lit("_common_type")).alias("finding"),
        F.col("crimeType").alias("label"),
        N,
    )
    overall = type_extremes_from_counts(counts).select(
        F.concat(F.col("extreme"), F.lit("_common_type")).alias("finding"), F.col("crimeType").alias("label"), N
    )
    return top.unionByName(in_top).unionByName(overall)


def filter_district(ds: DataFrame, name: str) -> DataFrame:
    """Rows whose district, lower-cased, equals ``name`` lower-cased; spaces are not trimmed."""
    return ds.where(lower_case("districtName") == lower_case(F.lit(name)))


def title_case_districts(ds: DataFrame) -> DataFrame:
    """Each distinct district key with its display label."""
    keys = ds.where(F.col("districtName").isNotNull()).select("districtName").distinct()
    return keys.select("districtName", title_case("districtName").alias("label"))


def lower_case_labels(ds: DataFrame) -> DataFrame:
    """Each distinct district key, its display label and the label turned back into a key."""
    return title_case_districts(ds).withColumn("key", lower_case("label"))


def distinct_ids_per_district(ds: DataFrame) -> DataFrame:
    """Per district: rows, distinct non-null incident ids and rows without an id.

    Two aggregations: by (district, id) first, so a large district spreads over
    many tasks, then by district over the much smaller result.
    """
    per_id = ds.where(F.col("districtName").isNotNull()).groupBy("districtName", "crimeID").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("districtName").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("crimeID").cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("crimeID").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_without_id"),
    )


def approx_distinct_ids_per_district(ds: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per district: exact rows and a HyperLogLog++ estimate of distinct incident ids (1% standard error)."""
    return ds.where(F.col("districtName").isNotNull()).groupBy("districtName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("crimeID", rsd=relative_sd).cast("double").alias("approx_distinct_ids"),
    )


def multi_outcome_crimes(ds: DataFrame) -> DataFrame:
    """Incident ids on more than one row, with their row count and number of distinct districts.

    Rows are first counted per (id, district), combined within each partition
    before the shuffle, then summed per id.
    """
    with_id = ds.where(F.col("crimeID").isNotNull())
    per_district = with_id.groupBy("crimeID", "districtName").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_district.groupBy("crimeID").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("districtName").cast("bigint").alias("districts")
    )
    return per_id.where(F.col("rows") > 1)
