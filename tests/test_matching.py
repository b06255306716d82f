"""Outcomes matched to incidents as streams, over rows made up for the test, with a restart after each arrival."""

import datetime as dt

from row_helpers import row_bag

from beatline.session import work_dir
from beatline.streaming import matching as M


def _day(n: int, micros: int = 0) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=n, microseconds=micros)


def _street(crime, day, district="x", status="Open", micros=0):
    return (crime, district, "Arson", status, _day(day, micros))


def _outcome(crime, day, outcome="Fined", district="x", micros=0):
    return (crime, district, outcome, _day(day, micros))


def _pair(street, outcome):
    return (*(street or outcome)[:2], *(street[2:] if street else (None,) * 3), *(outcome[2:] if outcome else (None,) * 2))


def test_matched_unmatched_and_late_rows(spark):
    root = work_dir(spark, "match_outcomes")
    a, b, c, d = _street("a", 0), _street("b", 1), _street("c", 2), _street("d", 3, district="y")
    a2, b2 = _outcome("a", 180), _outcome("b", 181, micros=1)  # 180 days apart, and a microsecond more
    early, other = _outcome("e", 5), _outcome("d", 100)  # before its incident; of another district
    e, null = _street("e", 150, status=None), _outcome("c", 150, outcome=None)
    late, late_outcome = _street("a", 20), _outcome("z", 10)
    arrivals = [([a, a, b, c, d], [early]), ([], [other]), ([e, _street("f", 190)], [a2, a2, b2, null, _outcome("f", 190)]), ([late], [late_outcome])]
    for street, outcomes in arrivals:
        spark.createDataFrame(street, M.STREET_LANDING_SCHEMA).write.mode("append").parquet(f"{root}/landing/street")
        spark.createDataFrame(outcomes, M.OUTCOMES_LANDING_SCHEMA).write.mode("append").parquet(f"{root}/landing/outcomes")
        M.start_match_outcomes(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    waiting = M.matched_outcomes(spark, f"{root}/out").collect()
    assert _pair(a, a2) in map(tuple, waiting) and not any(r.crimeID == "b" and r.outcome for r in waiting)
    M.end_feeds(spark, f"{root}/landing")
    for _ in range(2):  # a start with nothing new changes nothing
        M.start_match_outcomes(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint").awaitTermination()
        assert row_bag(M.matched_outcomes(spark, f"{root}/out").collect()) == row_bag([
            _pair(a, a2), _pair(b, None), _pair(None, b2), _pair(c, null), _pair(d, None), _pair(None, other), _pair(e, early),
            _pair(_street("f", 190), _outcome("f", 190)),
        ])
    assert [row_bag(rows.collect()) for rows in M.late_rows(spark, f"{root}/landing", f"{root}/out")] == [row_bag([late]), row_bag([late_outcome])]
