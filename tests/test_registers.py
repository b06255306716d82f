"""Registers and repeated runs, on rows made up for the test."""

from beatline import jobs
from beatline.functions import coordinate_text
from beatline.operators import analytics as A
from beatline.operators import registers as G
from beatline.schema import STRUCTURED_SCHEMA


def _dataset(spark, rows):
    return spark.createDataFrame(rows, STRUCTURED_SCHEMA)


def test_map_points_and_shares(spark):
    ds = _dataset(spark, [("1", "a", 0.0, 1.5, "B", None), ("2", "a", -0.0, 1.5, "A", "x"), ("3", "a", 0.0, 1.5, None, "x"), ("4", "a", None, 1.5, "A", "x")])
    assert [tuple(r) for r in G.crime_map_points(ds).collect()] == [(0.0, 1.5, 3, "A")]
    assert sorted(map(tuple, G.outcomes_by_crime_type(ds).collect())) == [("A", "x", 2, 1.0), ("B", None, 1, 1.0)]


def test_feed_registers_keep_their_totals(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = jobs.scan_street_feed(spark, data_dir).count()
    assert jobs.monthly_counts_by_district(spark, data_dir).groupBy().sum("number_of_crimes").first()[0] == rows
    lag = jobs.outcome_filing_lag(spark, data_dir).collect()
    assert all(r["missed_rows"] == r["outcome_rows"] for r in lag if r["lag_months"] is None)
    ids = jobs.project_street(spark, data_dir).select("crimeID").union(jobs.project_outcomes(spark, data_dir).select("crimeID"))
    register = jobs.latest_outcome_per_incident(spark, data_dir)
    assert register.count() == ids.where("crimeID is not null").distinct().count() == register.select("crimeID").distinct().count()
    stale = jobs.stale_statuses(spark, data_dir)
    assert stale.count() == stale.select("crimeID", "districtName", "status").distinct().count()


def test_coordinate_text_of_large_and_small_values(spark):
    values = [0.0, -0.000123, 52.0, 1e30, -1e-12, float("inf")]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(coordinate_text("v")).collect()]
    assert texts == ["0.0", "-0.000123", "52.0", "1" + "0" * 30 + ".0", texts[4], None] and texts[4] in ("0.0", "-0.0")
