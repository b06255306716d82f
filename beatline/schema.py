"""Column names, schemas and fixed vocabularies shared by every job.

The structured incident dataset has six columns in a fixed order; the keyed
store holds the same six as text plus a point location.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spellings of a missing value, matched exactly (case and spaces kept);
# the empty string is missing too.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "NULL", "null", "None", "NaN", "nan")

# Column names of the structured dataset, in their fixed output order.
STRUCTURED_COLUMNS = ("crimeID", "districtName", "latitude", "longitude", "crimeType", "lastOutcome")

STRUCTURED_SCHEMA = T.StructType(
    [
        T.StructField("crimeID", T.StringType()),
        T.StructField("districtName", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("crimeType", T.StringType()),
        T.StructField("lastOutcome", T.StringType()),
    ]
)

# Raw text layout of a saved structured dataset (snake_case, all text).
STRUCTURED_TEXT_COLUMNS = ("crime_id", "district_name", "latitude", "longitude", "crime_type", "last_outcome")

# Columns of the keyed incident store, all text; crime_id is the key.
STORE_COLUMNS = STRUCTURED_TEXT_COLUMNS + ("location",)
STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORE_COLUMNS])
STORE_KEY = "crime_id"

# The grouping unit of the reconciliation: one district's files in one folder.
GROUP_KEYS = ("sourceDir", "districtName")

# Join keys of the street/outcomes reconciliation.
JOIN_KEYS = ("sourceDir", "districtName", "crimeID", "latitude", "longitude")

# Header columns each feed kind must carry for the extract to bind by name.
REQUIRED_HEADERS = {
    "street": ("Crime ID", "Longitude", "Latitude", "Crime type", "Last outcome category"),
    "outcomes": ("Crime ID", "Longitude", "Latitude", "Outcome type"),
}

FEED_KINDS = ("street", "outcomes")

# Spatial reference of the stored point location (WGS 84).
SRID = 4326

# Columns of a raw street file row and of a raw outcomes file row, as stored
# in the record tables (header names in snake_case).
STREET_RECORD_COLUMNS = (
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
    "lsoa_code", "lsoa_name", "crime_type", "last_outcome_category", "context",
)
OUTCOME_RECORD_COLUMNS = (
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
    "lsoa_code", "lsoa_name", "outcome_type",
)

# CSV header name of each record column.
HEADER_TO_RECORD_COLUMN = {
    "Crime ID": "crime_id",
    "Month": "month",
    "Reported by": "reported_by",
    "Falls within": "falls_within",
    "Longitude": "longitude",
    "Latitude": "latitude",
    "Location": "location",
    "LSOA code": "lsoa_code",
    "LSOA name": "lsoa_name",
    "Crime type": "crime_type",
    "Last outcome category": "last_outcome_category",
    "Context": "context",
    "Outcome type": "outcome_type",
}

# Record columns that hold the required headers' fields, which are all that the extract reads of a record.
EXTRACT_RECORD_COLUMNS = {feed: tuple(HEADER_TO_RECORD_COLUMN[h] for h in headers) for feed, headers in REQUIRED_HEADERS.items()}

# A saved structured dataset as text, the layout streamed in from a landing folder.
STRUCTURED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STRUCTURED_TEXT_COLUMNS])

# The upload listing: one row per uploaded file.
FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Rows of the record tables, keyed by the file they come from.
STREET_RECORDS_SCHEMA, OUTCOME_RECORDS_SCHEMA = (
    T.StructType([T.StructField("file_id", T.LongType()), *(T.StructField(c, T.StringType()) for c in columns)])
    for columns in (STREET_RECORD_COLUMNS, OUTCOME_RECORD_COLUMNS)
)
