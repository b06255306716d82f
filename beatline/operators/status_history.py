"""How the status of incidents changed over time, as the uploads published it.

An incident's history holds one row per unbroken period with one status. It is
built from one row per incident and upload time, so repeated lines and busy
incidents are reduced within partitions before any row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.operators.feeds import classify_files, project_outcomes, project_street, scan_feed_rows
from beatline.operators.registers import months
from beatline.schema import OUTCOME_RECORD_COLUMNS, STREET_RECORD_COLUMNS
from beatline.sources.tables import FeedTables


def published_feeds(tables: FeedTables) -> tuple[DataFrame, DataFrame]:
    """Both projected feeds with the upload time of each row's file (``modified_at``); outcomes also keep their month."""
    files = classify_files(tables.files)
    street = scan_feed_rows(tables.street, files, "street", STREET_RECORD_COLUMNS, ("modified_at",))
    outcomes = scan_feed_rows(tables.outcomes, files, "outcomes", OUTCOME_RECORD_COLUMNS, ("modified_at",))
    return project_street(street, ("modified_at",)), project_outcomes(outcomes, ("modified_at", "month"))


def incident_status_history(tables: FeedTables) -> DataFrame:
    """The periods of each incident's status: crimeID, status, valid_from (inclusive) and valid_to (exclusive, null while it holds).

    At any time, the files uploaded until then decide. The outcome of the latest month counts, from
    the newest of its files; without outcomes, the status in the newest street file. Ties within one upload
    time go to the smallest outcome, or to the smallest crime type and then status. Rows without
    an id, a status or an upload time tell nothing.
    """
    street, outcomes = published_feeds(tables)
    # The smallest of these structs is the outcome that counts; months that cannot be read come last.
    filed = F.struct(F.coalesce(-months(F.col("month")), F.lit(0)).alias("month"), (-F.unix_micros("modified_at")).alias("age"), "lastOutcome")
    seen = F.struct(F.col("crimeType").isNull().alias("untyped"), "crimeType", "lastOutcome")
    rows = outcomes.withColumn("filed", filed).unionByName(street.withColumn("seen", seen), allowMissingColumns=True)
    rows = rows.where("crimeID is not null and lastOutcome is not null and modified_at is not null")
    moments = rows.groupBy("crimeID", F.col("modified_at").alias("valid_from")).agg(F.min("filed").alias("filed"), F.min("seen").alias("seen"))

    in_order = Window.partitionBy("crimeID").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status = F.coalesce(F.min("filed").over(so_far)["lastOutcome"], F.last("seen", ignorenulls=True).over(so_far)["lastOutcome"])
    changes = moments.select("crimeID", "valid_from", status.alias("status")).withColumn("before", F.lag("status").over(in_order))
    periods = changes.where(~F.col("status").eqNullSafe(F.col("before")))
    return periods.select("crimeID", "status", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def status_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """Add to each row of ``asked`` (crimeID and moment) the status its incident had then; null before the first one."""
    period = history.select(F.col("crimeID").alias("id"), "status", "valid_from", "valid_to")
    holds = (F.col("valid_from") <= F.col("moment")) & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    return asked.join(period, (F.col("crimeID") == F.col("id")) & holds, "left").drop("id", "valid_from", "valid_to")


def _next_month_start(moment: Column) -> Column:
    """The first day of a month whose start (UTC) is at or after a moment, whatever the session's time zone."""
    micros = F.unix_micros(moment)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(day, "month")
    return F.when((day == month) & (F.pmod(micros, F.lit(86_400_000_000)) == 0), month).otherwise(F.add_months(month, 1))


def statuses_over_time(history: DataFrame) -> DataFrame:
    """At the start of each month (UTC), how many incidents had each status as then published.

    Months run from the first one that starts with a known status to the first one after the last
    change. Periods are counted where they begin and end, not in every month between.
    """
    begins = history.select(_next_month_start(F.col("valid_from")).alias("as_of"), "status", F.lit(1).alias("change"))
    ends = history.where("valid_to is not null").select(_next_month_start(F.col("valid_to")).alias("as_of"), "status", F.lit(-1).alias("change"))
    # One row per status and month from here on.
    changes = begins.unionByName(ends).groupBy("status", "as_of").agg(F.sum("change").alias("change"))
    by_status = changes.groupBy("status").agg(F.min("as_of").alias("first"), F.max("as_of").alias("last"), F.map_from_entries(F.collect_list(F.struct("as_of", "change"))).alias("changes"))
    last = F.max("last").over(Window.partitionBy())
    days = by_status.withColumn("last", last).select("status", "changes", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("as_of"))
    so_far = Window.partitionBy("status").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = days.select("as_of", "status", F.sum(F.coalesce(F.col("changes")[F.col("as_of")], F.lit(0))).over(so_far).alias("incidents"))
    return counts.where("incidents > 0")
