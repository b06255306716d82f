"""What occurs together: incident ids shared between folders, and crime types that share places."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.operators.places import point_of
from beatline.session import checkpoint_root

#: Sketches keep up to 2^18 ids exactly; beyond that, estimates are off by about 0.2 per cent of all ids.
SKETCH_BITS = 18


def save_folder_sketches(rows: DataFrame, path: str) -> None:
    """Add a sketch of the incident ids of each folder in ``rows`` (sourceDir, crimeID) to those saved under ``path``."""
    with_id = rows.where("crimeID is not null")
    sketches = with_id.groupBy(F.col("sourceDir").alias("folder")).agg(F.theta_sketch_agg("crimeID", SKETCH_BITS).alias("ids"))
    sketches.write.mode("append").parquet(path)


def shared_folder_ids(spark: SparkSession, path: str) -> DataFrame:
    """Estimates, from saved sketches alone, of the ids that each two folders of an upload have together and share.

    Folders belong to one upload when their paths start with the same part. Sketches saved for one
    folder at different times are merged. Folders without ids are absent.
    """
    merged = spark.read.schema("folder string, ids binary").parquet(path).groupBy("folder").agg(F.theta_union_agg("ids", SKETCH_BITS).alias("ids"))
    upload = F.substring_index("folder", "/", 1).alias("upload")
    a, b = (merged.select(upload, F.col("folder").alias(f"folder_{x}"), F.col("ids").alias(x)) for x in "ab")
    pairs = a.join(b, "upload").where("folder_a < folder_b")
    total, shared = F.theta_union("a", "b", SKETCH_BITS), F.theta_intersection("a", "b")
    return pairs.select("folder_a", "folder_b", *(F.theta_sketch_estimate(s).cast("double").alias(n) for s, n in ((total, "total_ids"), (shared, "shared_ids"))))


def crime_types_together(ds: DataFrame, one_in: int = 50) -> DataFrame:
    """Sets of crime types that at least one place in ``one_in`` has completely, and how much more often than by chance.

    A place is a map point; it has a type if any row there does. ``share`` is the share of places with the whole
    set, ``lift`` that share divided by the product of the shares of its types.
    """
    checkpoint_root(ds.sparkSession)
    rows = ds.where("latitude is not null and longitude is not null and crimeType is not null")
    places = rows.groupBy(point_of().alias("point")).agg(F.collect_set("crimeType").alias("types")).persist()
    try:
        total = places.count()
        # A little less than wanted, as a product of fractions may be rounded up; the exact limit follows.
        found = FPGrowth(itemsCol="types", minSupport=(1 - 1e-9) / one_in).fit(places).freqItemsets if total else None
        if found is None:
            return ds.sparkSession.createDataFrame([], "types array<string>, places bigint, share double, lift double")
        sets = found.where(F.col("freq") * one_in >= total).select(F.array_sort("items").alias("types"), F.col("freq").alias("places"), (F.col("freq") / total).alias("share"))
        sets = sets.checkpoint()
    finally:
        places.unpersist()
    single = sets.where("size(types) = 1").select(F.col("types")[0].alias("type"), F.log("share").alias("log_share"))
    chance = sets.select("types", F.explode("types").alias("type")).join(single, "type").groupBy("types").agg(F.exp(F.sum("log_share")).alias("chance"))
    return sets.join(chance, "types").select("types", "places", "share", (F.col("share") / F.col("chance")).alias("lift"))
