"""A small hand-built upload tree whose extract was worked out by hand.

All rows are made up for the tests. The tree covers: null-to-null coordinate
matching, outcome fan-out, repeated lines, a coordinate mismatch, id-less rows
dropped in a paired group and kept in unpaired ones, a slug contained in
another slug, an outcome filed in a later folder, a header-only file, and a
stray file.
"""

from __future__ import annotations

import datetime as dt

from beatline.schema import FEED_FILES_SCHEMA, OUTCOME_RECORD_COLUMNS, STREET_RECORD_COLUMNS
from beatline.sources.tables import FeedTables

APR, MAY = "drop0001/2021/2021-04", "drop0002/2021/2021-05"
STREET_HEADER = ["Crime ID", "Month", "Reported by", "Falls within", "Longitude", "Latitude", "Location",
                 "LSOA code", "LSOA name", "Crime type", "Last outcome category", "Context"]
OUTCOME_HEADER = ["Crime ID", "Month", "Reported by", "Falls within", "Longitude", "Latitude", "Location",
                  "LSOA code", "LSOA name", "Outcome type"]


def _t(day: int) -> dt.datetime:
    return dt.datetime(2021, 6, day, 12, 0, 0)


FILES = [
    (1, APR, "2021-04-city-of-wexbridge-street.csv", STREET_HEADER, 100, _t(1)),
    (2, APR, "2021-04-city-of-wexbridge-outcomes.csv", OUTCOME_HEADER, 100, _t(20)),
    (3, APR, "2021-04-eastmoor-street.csv", STREET_HEADER, 100, _t(2)),
    (4, APR, "2021-04-north-eastmoor-outcomes.csv", OUTCOME_HEADER, 100, _t(3)),
    (5, APR, "notes.txt", None, 10, _t(4)),
    (6, MAY, "2021-05-city-of-wexbridge-outcomes.csv", OUTCOME_HEADER, 100, _t(21)),
    (7, APR, "2021-04-city-of-wexbridge-stop-and-search.csv", ["Type"], 100, _t(5)),
    (8, APR, "2021-04-zennor-street.csv", STREET_HEADER, 10, _t(22)),
    (9, APR, "2021-04-zennor-outcomes.csv", OUTCOME_HEADER, 100, _t(23)),
]


def _street(file_id, crime_id, lon, lat, crime_type, category):
    return (file_id, crime_id, "2021-04", "Force", "Force", lon, lat, "On or near Main Street", None, None,
            crime_type, category, None)


def _outcome(file_id, crime_id, lon, lat, outcome):
    return (file_id, crime_id, "2021-04", "Force", "Force", lon, lat, "On or near Main Street", None, None, outcome)


STREET = [
    _street(1, "c1", "-0.1", "51.5", "Burglary", "Under investigation"),
    _street(1, "c1", "-0.1", "51.5", "Burglary", "Under investigation"),
    _street(1, "c2", "NA", "NA", "Robbery", "Unable to prosecute"),
    _street(1, None, "-0.1", "51.5", "Anti-social behaviour", None),
    _street(1, "c3", "-0.2", "51.6", "Vehicle crime", "Investigation complete"),
    _street(3, "c4", "0.0001", "52.0", "Arson", None),
    _street(3, None, "0.0001", "52.0", "Anti-social behaviour", None),
    _street(3, "", "0.0001", "52.00", "Anti-social behaviour", None),
]
OUTCOMES = [
    _outcome(2, "c1", "-0.1", "51.50", "Offender given a caution"),
    _outcome(2, "c1", "-0.100", "51.5", "Court result unavailable"),
    _outcome(2, "c2", "nan", None, "Local resolution"),
    _outcome(2, "c3", "-0.25", "51.6", "Suspect charged"),
    _outcome(2, None, "-0.1", "51.5", "Investigation complete"),
    _outcome(4, "c5", "1.0", "53.0", "Suspect charged"),
    _outcome(6, "c1", "-0.1", "51.5", "Offender fined"),
    _outcome(9, None, "-5.0", "50.1", "Investigation complete"),
]

EXPECTED = [
    ("c1", "city of wexbridge", 51.5, -0.1, "Burglary", "Offender given a caution"),
    ("c1", "city of wexbridge", 51.5, -0.1, "Burglary", "Court result unavailable"),
    ("c2", "city of wexbridge", None, None, "Robbery", "Local resolution"),
    ("c3", "city of wexbridge", 51.6, -0.2, "Vehicle crime", "Investigation complete"),
    ("c3", "city of wexbridge", 51.6, -0.25, None, "Suspect charged"),
    ("c4", "eastmoor", 52.0, 0.0001, "Arson", None),
    (None, "eastmoor", 52.0, 0.0001, "Anti-social behaviour", None),
    ("c5", "north eastmoor", 53.0, 1.0, None, "Suspect charged"),
    ("c1", "city of wexbridge", 51.5, -0.1, None, "Offender fined"),
    (None, "zennor", 50.1, -5.0, None, "Investigation complete"),
]



def build_tree(spark) -> FeedTables:
    """The tree as the three tables the extract reads."""
    street_schema = "file_id BIGINT, " + ", ".join(f"{c} STRING" for c in STREET_RECORD_COLUMNS)
    outcome_schema = "file_id BIGINT, " + ", ".join(f"{c} STRING" for c in OUTCOME_RECORD_COLUMNS)
    return FeedTables(
        files=spark.createDataFrame(FILES, FEED_FILES_SCHEMA),
        street=spark.createDataFrame(STREET, street_schema),
        outcomes=spark.createDataFrame(OUTCOMES, outcome_schema),
    )
