"""Incidents in space: near repeats, and hot spots of map points.

Incidents share map points, so they are counted per point first. Only points that lie near each
other meet in a join, on the cells of a grid that is as wide as the distance asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.functions import null_if_missing, parse_double
from beatline.operators.registers import months
from beatline.session import checkpoint_root

EARTH_RADIUS = 6_371_008.8
#: Near repeats are counted for equal points (0) and for others up to these distances in metres.
DISTANCES = (0, 200, 400)
LAGS = 4


def point_of(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """A point as a struct that compares by value: adding zero turns -0.0 into 0.0."""
    return F.struct((F.col(latitude) + F.lit(0.0)).alias("latitude"), (F.col(longitude) + F.lit(0.0)).alias("longitude"))


def great_circle(a: str, b: str) -> Column:
    """Metres between two point columns along the sphere."""
    lat, lon = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) for c in ("latitude", "longitude"))
    across = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), F.pow(F.sin(lat / 2), 2) + across)))


def near_points(points: DataFrame, metres: int) -> DataFrame:
    """All pairs of different points (a before b) at most ``metres`` apart, with their distance ``apart``.

    ``points`` has distinct points. The grid has cubes in space, so it has no seams at the poles or the date line.
    """
    lat, lon = F.radians("point.latitude"), F.radians("point.longitude")
    # Rounding must not part points that lie a whole cell apart.
    axes = [F.floor(EARTH_RADIUS * x / (metres * 1.001)) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    cells = points.select("point", *(x.alias(n) for x, n in zip(axes, "xyz")))
    around = cells.select(F.col("point").alias("a"), *cells.columns[1:])
    for n in "xyz":
        around = around.withColumn(n, F.explode(F.array(*(F.col(n) + step for step in (-1, 0, 1)))))
    pairs = around.join(cells.withColumnRenamed("point", "b"), list("xyz")).where("a < b")
    return pairs.select("a", "b", great_circle("a", "b").alias("apart")).where(F.col("apart") <= metres)


def _pairs_by_lag(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of incidents within each group of ``keys``, by the months between them (``lag_months``, below ``LAGS``)."""
    lags = counts.select("*", F.explode(F.array(*map(F.lit, range(LAGS)))).alias("lag_months"))
    later = lags.select(*keys, (F.col("month") - F.col("lag_months")).alias("month"), F.col("n").alias("m"), "lag_months")
    pairs = F.when(F.col("lag_months") == 0, F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("m"))
    return counts.join(later, [*keys, "month"]).select(*keys, "lag_months", pairs.alias("pairs"))


def near_repeat_incidents(street: DataFrame) -> DataFrame:
    """Per crime type, how many pairs of incidents lie near each other in space and time, and how many chance would give.

    ``street`` has the rows of the street feed; one without id, type, month or place is left out, and copies count once.
    ``max_metres`` is the distance class and ``lag_months`` the months between the two. ``expected`` is the number
    if distance and time had nothing to do with each other. Types with fewer than two incidents have no rows.
    """
    rows = street.select(
        null_if_missing("crime_id").alias("id"), null_if_missing("crime_type").alias("crimeType"), months(F.col("month")).alias("month"),
        parse_double("latitude").alias("latitude"), parse_double("longitude").alias("longitude"),
    ).dropna().select("id", "crimeType", "month", point_of().alias("point")).distinct()
    checkpoint_root(street.sparkSession)
    # One row per type, map point and month: no more than the map has, however many incidents there are.
    counts = rows.groupBy("crimeType", "point", "month").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    near = near_points(counts.select("point").distinct(), DISTANCES[-1])
    near = near.select("a", "b", F.when(F.col("apart") <= DISTANCES[1], DISTANCES[1]).otherwise(DISTANCES[2]).alias("max_metres"))

    same = _pairs_by_lag(counts, ["crimeType", "point"]).select("crimeType", F.lit(0).alias("max_metres"), "lag_months", "pairs")
    first = counts.select("crimeType", F.col("point").alias("a"), F.col("month").alias("month_a"), F.col("n").alias("n_a"))
    second = counts.select("crimeType", F.col("point").alias("b"), F.col("month").alias("month_b"), F.col("n").alias("n_b"))
    other = near.join(first, "a").join(second, ["crimeType", "b"]).select("crimeType", "max_metres", F.abs(F.col("month_a") - F.col("month_b")).alias("lag_months"), (F.col("n_a") * F.col("n_b")).alias("pairs"))
    close = same.unionByName(other.where(F.col("lag_months") < LAGS)).groupBy("crimeType", "max_metres", "lag_months").agg(F.sum("pairs").alias("pairs"))

    own = counts.groupBy("crimeType", "point").agg(F.sum("n").alias("n")).select("crimeType", F.lit(0).alias("max_metres"), F.expr("n * (n - 1) div 2").alias("pairs"))
    by_distance = own.unionByName(other.select("crimeType", "max_metres", "pairs")).groupBy("crimeType", "max_metres").agg(F.sum("pairs").alias("at_distance"))
    monthly = counts.groupBy("crimeType", "month").agg(F.sum("n").alias("n"))
    by_lag = _pairs_by_lag(monthly, ["crimeType"]).groupBy("crimeType", "lag_months").agg(F.sum("pairs").alias("at_lag"))
    types = monthly.groupBy("crimeType").agg(F.sum("n").alias("n")).where("n > 1")
    classes = types.select("crimeType", "n", F.explode(F.array(*map(F.lit, DISTANCES))).alias("max_metres")).select("*", F.explode(F.array(*map(F.lit, range(LAGS)))).alias("lag_months"))
    full = classes.join(close, ["crimeType", "max_metres", "lag_months"], "left").join(by_distance, ["crimeType", "max_metres"], "left").join(by_lag, ["crimeType", "lag_months"], "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    expected = number("at_distance") * number("at_lag") / (F.col("n").cast("double") * (F.col("n") - 1) / 2)
    return full.select("crimeType", "max_metres", "lag_months", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), expected.alias("expected"))


def _joined_points(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The smallest point that links lead to from each node: point, area."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    areas = nodes.select("point", F.col("point").alias("area")).checkpoint()
    while True:
        beside = both.join(areas.select(F.col("point").alias("b"), F.col("area").alias("next")), "b").groupBy(F.col("a").alias("point")).agg(F.min("next").alias("next"))
        nearer = areas.join(beside, "point", "left").select("point", F.col("area").alias("before"), F.least("area", "next").alias("area"))
        # Going on to the area's own area halves the steps that are left.
        further = nearer.select(F.col("point").alias("area"), F.col("area").alias("further"))
        moved = nearer.join(further, "area").select("point", "before", F.col("further").alias("area")).checkpoint()
        areas = moved.select("point", "area")
        if moved.where("area != before").isEmpty():
            return areas


def crime_hot_spots(ds: DataFrame, metres: int = 500, least_share: float = 0.001) -> DataFrame:
    """Connected areas of map points with unusually many rows: heaviest point, points, rows and most common type.

    A point is dense if the rows on it and within ``metres`` make up ``least_share`` of all. Dense points near each other
    form one hot spot; another point joins the hot spot of its closest dense point within ``metres``. Ties go to the
    smallest latitude, then longitude, and of crime types to the smallest name.
    """
    checkpoint_root(ds.sparkSession)
    typed = ds.where("latitude is not null and longitude is not null").groupBy(point_of().alias("point"), "crimeType").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    weights = typed.groupBy("point").agg(F.sum("n").alias("weight")).checkpoint()
    near = near_points(weights.select("point"), metres).checkpoint()
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "apart"))
    around = both.join(weights.withColumnRenamed("point", "b"), "b").groupBy(F.col("a").alias("point")).agg(F.sum("weight").alias("around"))
    least = (weights.agg(F.sum("weight")).first()[0] or 0) * least_share
    dense = weights.join(around, "point", "left").where(F.col("weight") + F.coalesce("around", F.lit(0)) >= least).select("point").checkpoint()

    links = near.join(dense.withColumnRenamed("point", "a"), "a", "left_semi").join(dense.withColumnRenamed("point", "b"), "b", "left_semi")
    areas = _joined_points(links, dense)
    border = both.join(dense.withColumnRenamed("point", "a"), "a", "left_anti").join(areas.withColumnRenamed("point", "b"), "b")
    border = border.groupBy(F.col("a").alias("point")).agg(F.min(F.struct("apart", "b", "area"))["area"].alias("area"))
    members = areas.withColumn("dense", F.lit(True)).unionByName(border.withColumn("dense", F.lit(False))).checkpoint()

    heaviest = F.min(F.when(F.col("dense"), F.struct((-F.col("weight")).alias("less"), "point")))["point"]
    spots = members.join(weights, "point").groupBy("area").agg(heaviest.alias("top"), F.count(F.lit(1)).alias("points"), F.sum("weight").alias("number_of_crimes"))
    types = members.join(typed.where("crimeType is not null"), "point").groupBy("area", "crimeType").agg(F.sum("n").alias("n"))
    common = types.groupBy("area").agg(F.min(F.struct((-F.col("n")).alias("less"), "crimeType"))["crimeType"].alias("most_common_type"))
    return spots.join(common, "area", "left").select("top.latitude", "top.longitude", "points", "number_of_crimes", "most_common_type")
