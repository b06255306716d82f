"""Status histories, subtotals and unusual months on rows made up for the test, worked out by hand."""

import datetime as dt

from golden_tree import OUTCOME_HEADER, STREET_HEADER
from row_helpers import row_bag

from beatline.operators import status_history as H
from beatline.operators import trends as T
from beatline.schema import FEED_FILES_SCHEMA, OUTCOME_RECORDS_SCHEMA, STREET_RECORDS_SCHEMA
from beatline.sources.tables import FeedTables


def _day(month: int, day: int) -> dt.datetime:
    return dt.datetime(2021, month, day)


#: Two incidents: the street file is republished twice, and outcomes of two months come in the wrong order.
FILES = [(1, "street", _day(5, 1)), (2, "street", _day(6, 15)), (3, "street", _day(7, 1)), (4, "outcomes", _day(8, 1)), (5, "outcomes", _day(9, 2))]
STREET = [
    (1, "a", "Burglary", "Open"), (1, "a", "Burglary", "Open"), (1, "b", "Arson", None), (1, None, "Arson", "Open"),
    (2, "a", "Burglary", "Open"), (2, "b", "Arson", "Open"), (3, "a", "Theft", "Closed"), (3, "a", None, "Ajar"), (3, "b", "Arson", "Open"),
]
OUTCOMES = [(4, "a", "2021-07", "Fined"), (5, "a", "2021-06", "Charged"), (5, "b", "2021-08", "Freed"), (5, "b", "2021-08", "Charged"), (5, "b", "2021-09", None)]


def _tables(spark) -> FeedTables:
    headers = {"street": STREET_HEADER, "outcomes": OUTCOME_HEADER}
    files = [(i, f"drop{i}", f"2021-05-x-{feed}.csv", headers[feed], 1, at) for i, feed, at in FILES]
    street = [(i, crime, "2021-04", "F", "F", None, None, None, None, None, kind, status, None) for i, crime, kind, status in STREET]
    outcomes = [(i, crime, month, "F", "F", None, None, None, None, None, outcome) for i, crime, month, outcome in OUTCOMES]
    return FeedTables(
        spark.createDataFrame(files, FEED_FILES_SCHEMA), spark.createDataFrame(street, STREET_RECORDS_SCHEMA), spark.createDataFrame(outcomes, OUTCOME_RECORDS_SCHEMA)
    )


def test_statuses_hold_until_a_newer_one_is_published(spark):
    history = H.incident_status_history(_tables(spark))
    assert row_bag(history.collect()) == row_bag([
        ("a", "Open", _day(5, 1), _day(7, 1)), ("a", "Closed", _day(7, 1), _day(8, 1)), ("a", "Fined", _day(8, 1), None),
        ("b", "Open", _day(6, 15), _day(9, 2)), ("b", "Charged", _day(9, 2), None),
    ])
    asked = [("a", _day(4, 30)), ("a", _day(5, 1)), ("a", _day(6, 30)), ("a", _day(7, 1)), ("a", _day(12, 1)), ("b", _day(9, 1)), ("c", _day(9, 1)), (None, _day(9, 1))]
    found = H.status_at(history, spark.createDataFrame(asked, "crimeID string, moment timestamp"))
    expected = [None, "Open", "Open", "Closed", "Fined", "Open", None, None]
    assert row_bag(found.select("crimeID", "moment", "status").collect()) == row_bag([(*a, s) for a, s in zip(asked, expected)])


def test_backlog_at_the_start_of_each_month(spark):
    counts = H.statuses_over_time(H.incident_status_history(_tables(spark)))
    expected = [(5, "Open", 1), (6, "Open", 1), (7, "Open", 1), (7, "Closed", 1), (8, "Open", 1), (8, "Fined", 1), (9, "Open", 1), (9, "Fined", 1), (10, "Fined", 1), (10, "Charged", 1)]
    assert row_bag(counts.collect()) == row_bag([(dt.date(2021, month, 1), status, n) for month, status, n in expected])
    assert H.statuses_over_time(H.incident_status_history(_tables(spark)).where("false")).count() == 0


def test_each_subtotal_equals_its_own_grouping(spark):
    rows = [("x", "2021-04", "A", "1"), ("x", "2021-04", "A", "1"), ("x", "2021-05", None, "1"), ("y", "2021-04", "NA", None), ("y", "2021-04", "B", "2")]
    street = spark.createDataFrame(rows, "districtName string, month string, crime_type string, crime_id string")
    totals = {(r[:3], r[3:6]): r[6:] for r in map(tuple, T.crime_subtotals(street).collect())}
    clean = [(d, m, None if t == "NA" else t, i) for d, m, t, i in rows]
    expected = {}
    for flags in [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]:
        for row in clean:
            key = tuple(None if flag else value for flag, value in zip(flags, row))
            group = [r for r in clean if all(flag or r[i] == row[i] for i, flag in enumerate(flags))]
            expected[key, flags] = (len(group), len({r[3] for r in group} - {None}))
    assert totals == expected


def test_a_peak_is_found_and_a_missing_month_counts_as_zero(spark):
    quiet = [("x", f"2021-{m:02d}", 10 + m % 2) for m in range(1, 13) if m != 6]
    rows = [*quiet, ("x", "2022-01", 60), ("y", "2021-12", 1), ("y", "no month", 5)]
    monthly = spark.createDataFrame(rows, "districtName string, month string, distinct_ids bigint")
    found = {(r.districtName, r.month): r for r in T.unusual_months(monthly).collect()}
    assert len(found) == 2 * 13
    assert [month for (district, month), r in found.items() if r.unusual and district == "x"] == ["2021-06", "2022-01"]
    assert (found["x", "2021-06"].incidents, found["x", "2022-01"].expected, found["x", "2022-01"].spread) == (0, 10.5, 1.0)
    assert found["x", "2021-03"].unusual is None and found["y", "2021-12"].unusual is False


def test_subtotals_never_copy_ids_for_each_grouping(spark):
    street = spark.createDataFrame([("a", "2020-01", "Drugs", "1")], "districtName string, month string, crime_type string, crime_id string")
    plan = T.crime_subtotals(street)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand [" in line]
    assert copied and not any("crime_id" in line for line in copied)
