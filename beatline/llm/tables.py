"""Tables that a job writes on its way, and running totals over them.

A table written to the shared folder cuts the lineage: work that was done is
not done again when an executor is lost or a later step reads it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.session import work_dir

#: The rows of one group are dealt to this many tasks at most.
GROUP_PARTS = 64
#: For writing Parquet rows of some MB each. A reader holds a row group's rows at once, by default
#: as many as fit 128 MB once compressed.
LARGE_ROWS = {"parquet.block.row.count.limit": 8}


def written(df: DataFrame, name: str, **options: int) -> DataFrame:
    """The rows of ``df``, written once to a new shared folder, with these options, and read from there."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_global_start(table: DataFrame, part_end: Column, start: str) -> DataFrame:
    """Add where each row starts counted over all parts, from its start within its part.

    ``table`` has the columns ``part`` (the number of the task that wrote the row) and
    ``part_start``; ``part_end`` is the row's end within its part. Only one total per
    part is summed in order and broadcast, so both grow with the number of tasks, not rows.
    """
    totals = table.groupBy("part").agg(F.max(part_end).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return table.join(F.broadcast(bases), "part").withColumn(start, F.col("base") + F.col("part_start")).drop("base")


def with_group_value(rows: DataFrame, key: str, other: str, partial: Column, total: Callable[[str], Column], name: str) -> DataFrame:
    """Add ``name``, one value for all rows that share ``key``: ``partial`` over parts of them, then ``total`` over the parts.

    Rows are dealt by the key and a hash of the column ``other``, so a group with a large share
    of all rows is spread over many tasks. Rows with a null key are left out.
    """
    dealt = rows.withColumn("group_part", F.pmod(F.xxhash64(other), F.lit(GROUP_PARTS))).repartition(key, "group_part")
    parts = dealt.groupBy(key, "group_part").agg(partial.alias(name))
    groups = parts.groupBy(key).agg(total(name).alias(name), F.collect_list("group_part").alias("parts"))
    return dealt.join(groups.select(key, name, F.explode("parts").alias("group_part")), [key, "group_part"]).drop("group_part")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
