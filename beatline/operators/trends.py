"""Counts over districts, months and crime types: subtotals for reports, and months out of the ordinary."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions import null_if_missing
from beatline.operators.registers import months


def crime_subtotals(street: DataFrame) -> DataFrame:
    """Street rows and distinct incident ids by district, month and crime type, with all subtotals and the grand total.

    A column that a row totals is null there, and its flag (all_districts, all_months, all_types) is
    true. A null crimeType without the flag stands for the rows without a type. Each id is first
    gathered with the groups it occurs in, so ids are never spread over the eight groupings: what is left counts groups.
    """
    keys = {"districtName": "all_districts", "month": "all_months", "crimeType": "all_types"}
    typed = street.select("districtName", "month", null_if_missing("crime_type").alias("crimeType"), null_if_missing("crime_id").alias("crime_id"))
    rows = typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).cube(*keys).agg(
        *((F.grouping(key) == 1).alias(flag) for key, flag in keys.items()), F.sum("n").alias("number_of_crimes"), F.lit(0).cast("long").alias("distinct_ids")
    )
    groups = []
    for totalled in itertools.product((False, True), repeat=len(keys)):
        values = [F.when(F.lit(not total), F.col(key)).alias(key) for key, total in zip(keys, totalled)]
        flags = [F.lit(total).alias(flag) for flag, total in zip(keys.values(), totalled)]
        groups.append(F.collect_set(F.struct(*values, *flags)))
    per_id = typed.where("crime_id is not null").groupBy("crime_id").agg(F.flatten(F.array(*groups)).alias("groups"))
    ids = per_id.select(F.inline("groups")).groupBy(*keys, *keys.values()).agg(F.lit(0).cast("long").alias("number_of_crimes"), F.count(F.lit(1)).alias("distinct_ids"))
    counts = (F.sum(name).alias(name) for name in ("number_of_crimes", "distinct_ids"))
    return rows.unionByName(ids).groupBy(*keys, *keys.values()).agg(*counts)


def _median(values: Column) -> Column:
    """The median of an array of numbers: the mean of the middle two when their number is even."""
    ordered = F.array_sort(values)
    n = F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_months(monthly: DataFrame, history: int = 12, least_history: int = 3, limit: float = 4.5) -> DataFrame:
    """Each district's incidents per calendar month, flagged where they are far from what the months before suggest.

    ``monthly`` comes from ``monthly_counts_by_district``. The calendar has every month from the first to the last of
    any district; a month without rows counts 0. ``expected`` is the median of up to ``history`` months
    before, ``spread`` their median distance from it, 1 at least. A month is unusual when it differs
    by more than ``limit`` times the spread; with fewer than ``least_history`` months before it,
    nothing can be said. Months not written as yyyy-mm are left out.
    """
    counts = monthly.select("districtName", months(F.col("month")).alias("number"), "distinct_ids").where("number is not null")
    districts = counts.groupBy("districtName").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.map_from_entries(F.collect_list(F.struct("number", "distinct_ids"))).alias("known")
    )
    # One row per district, so a single task can find the first and last month of all.
    everywhere = Window.partitionBy()
    bounds = districts.select("districtName", "known", F.min("first").over(everywhere).alias("first"), F.max("last").over(everywhere).alias("last"))
    calendar = bounds.select("districtName", "known", F.explode(F.sequence("first", "last")).alias("number"))
    before = Window.partitionBy("districtName").orderBy("number").rowsBetween(-history, -1)
    rows = calendar.withColumn("incidents", F.coalesce(F.col("known")[F.col("number")], F.lit(0))).withColumn("before", F.collect_list("incidents").over(before))
    rows = rows.withColumn("expected", F.when(F.size("before") >= least_history, _median(F.col("before"))))
    distances = F.transform("before", lambda n: F.abs(n - F.col("expected")))
    rows = rows.withColumn("spread", F.when(F.col("expected").isNotNull(), F.greatest(_median(distances), F.lit(1.0))))
    month = F.format_string("%04d-%02d", F.floor((F.col("number") - 1) / 12), F.pmod(F.col("number") - 1, F.lit(12)) + 1)
    unusual = F.abs(F.col("incidents") - F.col("expected")) > limit * F.col("spread")
    return rows.select("districtName", month.alias("month"), "incidents", "expected", "spread", unusual.alias("unusual"))
