"""Reference SQL (DuckDB) for the analytics over a saved structured dataset.

Each constant states, the plain way, what the Spark job of the same name
returns, over ``structured_rows`` registered as a view. Tests run both and
compare. Ties go to the smallest label in binary string order.
"""

from beatline.operators.sql_parts import FEED_CTES, STRUCTURED_CTE, coordinate_text, query, title_case

# The freshly extracted dataset as the ``ds`` the analytics read (extract mode).
EXTRACTED_CTES = FEED_CTES + ",\nds AS (SELECT * FROM extracted)"

_DISTRICT_COUNTS = """district_counts AS (
  SELECT districtName, count(*) AS n FROM ds WHERE districtName IS NOT NULL GROUP BY districtName)"""
_TYPED_COUNTS = """typed_counts AS (
  SELECT districtName, crimeType, count(*) AS n FROM ds
  WHERE districtName IS NOT NULL AND crimeType IS NOT NULL GROUP BY districtName, crimeType)"""
_TOP = """top AS (SELECT districtName, n FROM district_counts ORDER BY n DESC, districtName LIMIT 1)"""
_TYPE_COUNTS = """type_counts AS (
  SELECT crimeType, count(*) AS n FROM ds WHERE crimeType IS NOT NULL GROUP BY crimeType)"""
_TOP_TYPE_COUNTS = """top_type_counts AS (
  SELECT c.crimeType, c.n FROM typed_counts c JOIN top USING (districtName))"""
_RANKED = """ranked AS (
  SELECT districtName, crimeType, n,
         row_number() OVER (PARTITION BY districtName ORDER BY n DESC, crimeType) AS most_rank,
         row_number() OVER (PARTITION BY districtName ORDER BY n, crimeType) AS least_rank
  FROM typed_counts)"""

COUNT_BY_DISTRICT_SQL = query(
    STRUCTURED_CTE, _DISTRICT_COUNTS, select="SELECT districtName, n::BIGINT AS number_of_crimes FROM district_counts"
)

COUNT_BY_TYPE_SQL = query(
    STRUCTURED_CTE, _TYPE_COUNTS, select="SELECT crimeType, n::BIGINT AS number_of_crimes FROM type_counts"
)

COUNT_BY_DISTRICT_TYPE_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS,
    select="SELECT districtName, crimeType, n::BIGINT AS number_of_crimes FROM typed_counts",
)

COUNT_TYPES_IN_TOP_DISTRICT_SQL = query(
    STRUCTURED_CTE, _DISTRICT_COUNTS, _TYPED_COUNTS, _TOP, _TOP_TYPE_COUNTS,
    select="SELECT crimeType, n::BIGINT AS number_of_crimes FROM top_type_counts",
)

DISTRICT_COLUMN_MAX_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS,
    select="SELECT districtName, max(crimeType) AS crimeType, max(n)::BIGINT AS number_of_crimes "
    "FROM typed_counts GROUP BY districtName",
)

DISTRICT_COLUMN_MIN_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS,
    select="SELECT districtName, min(crimeType) AS crimeType, min(n)::BIGINT AS number_of_crimes "
    "FROM typed_counts GROUP BY districtName",
)

DISTINCT_ROWS_SQL = query(STRUCTURED_CTE, select="SELECT DISTINCT * FROM ds")

MOST_COMMON_TYPE_PER_DISTRICT_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS, _RANKED,
    select="SELECT districtName, crimeType, n::BIGINT AS number_of_crimes FROM ranked WHERE most_rank = 1",
)

LEAST_COMMON_TYPE_PER_DISTRICT_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS, _RANKED,
    select="SELECT districtName, crimeType, n::BIGINT AS number_of_crimes FROM ranked WHERE least_rank = 1",
)

DISTINCT_IDS_PER_DISTRICT_SQL = query(
    STRUCTURED_CTE,
    select="SELECT districtName, count(*)::BIGINT AS rows, count(DISTINCT crimeID)::BIGINT AS distinct_ids, "
    "count(*) FILTER (WHERE crimeID IS NULL)::BIGINT AS rows_without_id "
    "FROM ds WHERE districtName IS NOT NULL GROUP BY districtName",
)

FILTER_DISTRICT_SQL = query(STRUCTURED_CTE, select="SELECT * FROM ds WHERE lower(districtName) = lower('Greater Dunmore')")

ROWS_OF_TOP_DISTRICT_SQL = query(
    STRUCTURED_CTE, _DISTRICT_COUNTS, _TOP, select="SELECT ds.* FROM ds JOIN top USING (districtName)"
)

TOP_DISTRICT_SQL = query(
    STRUCTURED_CTE, _DISTRICT_COUNTS, _TOP,
    select=f"SELECT districtName, {title_case('districtName')} AS label, n::BIGINT AS number_of_crimes FROM top",
)


def _extremes(counts: str, label: str, extra: str = "") -> str:
    return f"""SELECT * FROM (
  (SELECT 'most' AS extreme{extra}, {label}, n::BIGINT AS number_of_crimes FROM {counts} ORDER BY n DESC, {label} LIMIT 1)
  UNION ALL
  (SELECT 'least' AS extreme{extra}, {label}, n::BIGINT AS number_of_crimes FROM {counts} ORDER BY n, {label} LIMIT 1))"""


TYPE_EXTREMES_SQL = query(STRUCTURED_CTE, _TYPE_COUNTS, select=_extremes("type_counts", "crimeType"))

TOP_DISTRICT_TYPE_EXTREMES_SQL = query(
    STRUCTURED_CTE, _DISTRICT_COUNTS, _TYPED_COUNTS, _TOP,
    """top_typed AS (SELECT c.districtName, c.crimeType, c.n FROM typed_counts c JOIN top USING (districtName))""",
    select=_extremes("top_typed", "crimeType", extra=", districtName"),
)

TITLE_CASE_DISTRICTS_SQL = query(
    STRUCTURED_CTE,
    select=f"SELECT DISTINCT districtName, {title_case('districtName')} AS label FROM ds WHERE districtName IS NOT NULL",
)

LOWER_CASE_LABELS_SQL = query(
    STRUCTURED_CTE,
    select=f"SELECT DISTINCT districtName, {title_case('districtName')} AS label, "
    f"lower({title_case('districtName')}) AS key FROM ds WHERE districtName IS NOT NULL",
)

_CHART_SELECT = f"""SELECT 'district' AS chart, (row_number() OVER (ORDER BY n, districtName))::INT AS position,
       {title_case('districtName')} AS label, n::BIGINT AS number_of_crimes FROM district_counts
UNION ALL
SELECT 'type', (row_number() OVER (ORDER BY n, crimeType))::INT, crimeType, n::BIGINT FROM type_counts"""
CHART_DATA_SQL = query(STRUCTURED_CTE, _DISTRICT_COUNTS, _TYPE_COUNTS, select=_CHART_SELECT)
EXTRACT_CHART_DATA_SQL = query(EXTRACTED_CTES, _DISTRICT_COUNTS, _TYPE_COUNTS, select=_CHART_SELECT)

RANK_DISTRICT_EXTREMES_SQL = query(
    STRUCTURED_CTE, _TYPED_COUNTS,
    """col_max AS (SELECT districtName, max(crimeType) AS crimeType, max(n) AS n FROM typed_counts GROUP BY districtName)""",
    """col_min AS (SELECT districtName, min(crimeType) AS crimeType, min(n) AS n FROM typed_counts GROUP BY districtName)""",
    select="""SELECT 'max' AS "table", (row_number() OVER (ORDER BY n DESC, districtName))::INT AS position,
       districtName, crimeType, n::BIGINT AS number_of_crimes FROM col_max
UNION ALL
SELECT 'min', (row_number() OVER (ORDER BY n DESC, districtName))::INT, districtName, crimeType, n::BIGINT FROM col_min""",
)

_REPORT_SELECT = f"""SELECT d.districtName, {title_case('d.districtName')} AS district, d.n::BIGINT AS total,
       m.crimeType AS most_common_type, m.n::BIGINT AS most_common_count,
       l.crimeType AS least_common_type, l.n::BIGINT AS least_common_count
FROM district_counts d
JOIN ranked m ON m.districtName = d.districtName AND m.most_rank = 1
JOIN ranked l ON l.districtName = d.districtName AND l.least_rank = 1"""
DISTRICT_REPORT_SQL = query(STRUCTURED_CTE, _DISTRICT_COUNTS, _TYPED_COUNTS, _RANKED, select=_REPORT_SELECT)
EXTRACT_DISTRICT_REPORT_SQL = query(EXTRACTED_CTES, _DISTRICT_COUNTS, _TYPED_COUNTS, _RANKED, select=_REPORT_SELECT)

_TOP_TYPED = """top_typed AS (SELECT c.crimeType, c.n FROM typed_counts c JOIN top USING (districtName))"""
_INSIGHTS_SELECT = f"""SELECT 'top_district' AS finding, {title_case('districtName')} AS label, n::BIGINT AS number_of_crimes FROM top
UNION ALL (SELECT 'top_district_most_common_type', crimeType, n::BIGINT FROM top_typed ORDER BY n DESC, crimeType LIMIT 1)
UNION ALL (SELECT 'top_district_least_common_type', crimeType, n::BIGINT FROM top_typed ORDER BY n, crimeType LIMIT 1)
UNION ALL (SELECT 'most_common_type', crimeType, n::BIGINT FROM type_counts ORDER BY n DESC, crimeType LIMIT 1)
UNION ALL (SELECT 'least_common_type', crimeType, n::BIGINT FROM type_counts ORDER BY n, crimeType LIMIT 1)"""
INSIGHTS_SQL = query(STRUCTURED_CTE, _DISTRICT_COUNTS, _TYPED_COUNTS, _TYPE_COUNTS, _TOP, _TOP_TYPED, select=_INSIGHTS_SELECT)
EXTRACT_INSIGHTS_SQL = query(
    EXTRACTED_CTES, _DISTRICT_COUNTS, _TYPED_COUNTS, _TYPE_COUNTS, _TOP, _TOP_TYPED, select=_INSIGHTS_SELECT
)

SCAN_STRUCTURED_CSV_SQL = query(STRUCTURED_CTE, select="SELECT * FROM ds")

POINT_EWKT_SQL = query(
    STRUCTURED_CTE,
    select=f"""SELECT crimeID, latitude, longitude,
       'SRID=4326;point(' || {coordinate_text('longitude')} || ' ' || {coordinate_text('latitude')} || ')' AS location
FROM ds""",
)

COORDINATE_TEXT_SQL = query(
    STRUCTURED_CTE,
    """vals AS (SELECT latitude AS value FROM ds UNION SELECT longitude FROM ds)""",
    select=f"SELECT value, {coordinate_text('value')} AS text FROM vals WHERE value IS NOT NULL AND isfinite(value)",
)
