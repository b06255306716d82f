"""Every count and finding on a small made-up dataset whose answers were worked out by hand.

It has ties, rows without a type, rows without an id and a type with a comma and quotes.
"""

from __future__ import annotations

import pytest

from beatline import jobs
from beatline.operators import analytics as A
from beatline.schema import STRUCTURED_SCHEMA

MET, CITY, WALES = "metropolitan", "city of london", "north wales"
ASB, THEFT = "Anti-social behaviour", 'Theft, "other"'
ROWS = [
    ("m1", MET, 51.5, -0.1, "Burglary", "Charged"),
    ("m1", MET, 51.5, -0.1, None, "Fined"),
    ("m2", MET, 51.6, -0.2, "Burglary", "No suspect"),
    ("m3", MET, None, None, "Drugs", "Cautioned"),
    ("m4", MET, 51.7, -0.3, "Burglary", "Charged"),
    ("m4", MET, 51.7, -0.3, "Burglary", "Fined"),
    ("m5", MET, 51.8, -0.4, "Robbery", "Under investigation"),
    ("m5", MET, 51.8, -0.41, None, "Charged"),
    ("m6", MET, 51.4, -0.000123, THEFT, None),
    ("m7", MET, 51.9, -0.5, None, "Fined"),
    ("m8", MET, 51.3, -0.6, "Drugs", "Under investigation"),
    ("c1", CITY, 51.51, -0.09, "Drugs", None),
    (None, CITY, 51.52, -0.08, ASB, None),
    (None, CITY, 51.53, -0.07, ASB, None),
    ("w1", WALES, 53.1, -3.8, None, "Charged"),
]
EXPECTED = {
    A.count_by_district: [(CITY, 3), (MET, 11), (WALES, 1)],
    A.count_by_type: [(ASB, 2), ("Burglary", 4), ("Drugs", 3), ("Robbery", 1), (THEFT, 1)],
    A.count_by_district_type: [(CITY, ASB, 2), (CITY, "Drugs", 1), (MET, "Burglary", 4), (MET, "Drugs", 2), (MET, "Robbery", 1), (MET, THEFT, 1)],
    A.count_types_in_top_district: [("Burglary", 4), ("Drugs", 2), ("Robbery", 1), (THEFT, 1)],
    A.district_column_max: [(CITY, "Drugs", 2), (MET, THEFT, 4)],
    A.district_column_min: [(CITY, ASB, 1), (MET, "Burglary", 1)],
    A.most_common_type_per_district: [(CITY, ASB, 2), (MET, "Burglary", 4)],
    A.least_common_type_per_district: [(CITY, "Drugs", 1), (MET, "Robbery", 1)],
    A.top_district: [(MET, "Metropolitan", 11)],
    A.type_extremes: [("least", "Robbery", 1), ("most", "Burglary", 4)],
    A.top_district_type_extremes: [("least", MET, "Robbery", 1), ("most", MET, "Burglary", 4)],
}


@pytest.mark.parametrize("finding", EXPECTED, ids=lambda f: f.__name__)
def test_finding_gives_the_worked_rows(spark, finding):
    rows = finding(spark.createDataFrame(ROWS, STRUCTURED_SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == EXPECTED[finding]


def test_top_districts_rows_are_all_of_its_rows(spark):
    rows = A.rows_of_top_district(spark.createDataFrame(ROWS, STRUCTURED_SCHEMA)).collect()
    assert sorted(r["crimeID"] for r in rows) == [r[0] for r in ROWS if r[1] == MET]


def test_estimated_ids_lie_within_five_per_cent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r[0]: r[1] for r in jobs.distinct_ids_per_district(spark, data_dir).collect()}
    estimated = {r[0]: r[1] for r in jobs.approx_distinct_ids_per_district(spark, data_dir).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[d] - n) <= 0.05 * n for d, n in exact.items())
