"""Reference SQL (DuckDB) for the keyed store jobs, over ``structured_rows`` and ``stored_crimes`` views.

A load keeps every stored row and adds, per new non-null id, the first batch
row by crimeType, lastOutcome, districtName, latitude, longitude (ascending,
nulls last), in store form: coordinates as plain decimal text and a point
location, null when either coordinate is null.
"""

from beatline.operators.analytics_sql import EXTRACTED_CTES
from beatline.operators.sql_parts import STRUCTURED_CTE, coordinate_text, query, title_case

_NEW_ROWS = f"""picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY crimeID
      ORDER BY crimeType NULLS LAST, lastOutcome NULLS LAST, districtName NULLS LAST,
               latitude NULLS LAST, longitude NULLS LAST) AS k
    FROM ds WHERE crimeID IS NOT NULL)
  WHERE k = 1 AND crimeID NOT IN (SELECT crime_id FROM stored_crimes)),
new_rows AS (
  SELECT crimeID AS crime_id, districtName AS district_name,
         {coordinate_text('latitude')} AS latitude, {coordinate_text('longitude')} AS longitude,
         crimeType AS crime_type, lastOutcome AS last_outcome,
         'SRID=4326;point(' || {coordinate_text('longitude')} || ' ' || {coordinate_text('latitude')} || ')' AS location
  FROM picked)"""

_STORE_COLUMNS = "crime_id, district_name, latitude, longitude, crime_type, last_outcome, location"

INSERT_NEW_CRIMES_SQL = query(STRUCTURED_CTE, _NEW_ROWS, select="SELECT * FROM new_rows")

LOAD_CRIME_STORE_SQL = query(
    STRUCTURED_CTE, _NEW_ROWS,
    select=f"SELECT {_STORE_COLUMNS} FROM stored_crimes UNION ALL SELECT {_STORE_COLUMNS} FROM new_rows",
)

EXTRACT_AND_LOAD_STORE_SQL = query(
    EXTRACTED_CTES, _NEW_ROWS,
    select=f"SELECT {_STORE_COLUMNS} FROM stored_crimes UNION ALL SELECT {_STORE_COLUMNS} FROM new_rows",
)

LOAD_SUMMARY_SQL = query(
    STRUCTURED_CTE,
    select="""SELECT count(*)::BIGINT AS offered,
       count(*) FILTER (WHERE crimeID IS NULL)::BIGINT AS null_key,
       count(*) FILTER (WHERE crimeID IN (SELECT crime_id FROM stored_crimes))::BIGINT AS existing,
       count(DISTINCT crimeID) FILTER (WHERE crimeID NOT IN (SELECT crime_id FROM stored_crimes))::BIGINT AS inserted,
       (count(*) FILTER (WHERE crimeID NOT IN (SELECT crime_id FROM stored_crimes))
        - count(DISTINCT crimeID) FILTER (WHERE crimeID NOT IN (SELECT crime_id FROM stored_crimes)))::BIGINT AS duplicate
FROM ds""",
)

EXTRACT_LOAD_REPORT_SQL = query(
    EXTRACTED_CTES, _NEW_ROWS,
    """entered AS (SELECT districtName, count(*) AS n FROM picked GROUP BY districtName)""",
    select="""SELECT ds.districtName, count(*)::BIGINT AS offered,
       count(*) FILTER (WHERE crimeID IS NULL)::BIGINT AS null_key,
       count(*) FILTER (WHERE crimeID IN (SELECT crime_id FROM stored_crimes))::BIGINT AS existing,
       coalesce(any_value(entered.n), 0)::BIGINT AS inserted,
       (count(*) FILTER (WHERE crimeID NOT IN (SELECT crime_id FROM stored_crimes)) - coalesce(any_value(entered.n), 0))::BIGINT AS duplicate
FROM ds LEFT JOIN entered ON ds.districtName IS NOT DISTINCT FROM entered.districtName GROUP BY ds.districtName""",
)

SELECT_ALL_STORED_SQL = f"SELECT {_STORE_COLUMNS} FROM stored_crimes"

ENSURE_STORE_SCHEMA_SQL = SELECT_ALL_STORED_SQL

QUERY_STORE_COUNTS_SQL = """SELECT district_name, count(*)::BIGINT AS stored_rows, count(location)::BIGINT AS with_location
FROM stored_crimes GROUP BY district_name"""

_STORED_AS_DS = """sd AS (
  SELECT CASE WHEN district_name IN ('', 'nan', 'None') THEN NULL ELSE district_name END AS districtName,
         CASE WHEN crime_type IN ('', 'nan', 'None') THEN NULL ELSE crime_type END AS crimeType
  FROM stored_crimes)"""

STORE_INSIGHTS_SQL = query(
    _STORED_AS_DS,
    """dc AS (SELECT districtName, count(*) AS n FROM sd WHERE districtName IS NOT NULL GROUP BY districtName)""",
    """top AS (SELECT districtName, n FROM dc ORDER BY n DESC, districtName LIMIT 1)""",
    """top_typed AS (SELECT crimeType, count(*) AS n FROM sd JOIN top USING (districtName)
                     WHERE crimeType IS NOT NULL GROUP BY crimeType)""",
    """tc AS (SELECT crimeType, count(*) AS n FROM sd WHERE crimeType IS NOT NULL GROUP BY crimeType)""",
    select=f"""SELECT 'top_district' AS finding, {title_case('districtName')} AS label, n::BIGINT AS number_of_crimes FROM top
UNION ALL (SELECT 'top_district_most_common_type', crimeType, n::BIGINT FROM top_typed ORDER BY n DESC, crimeType LIMIT 1)
UNION ALL (SELECT 'top_district_least_common_type', crimeType, n::BIGINT FROM top_typed ORDER BY n, crimeType LIMIT 1)
UNION ALL (SELECT 'most_common_type', crimeType, n::BIGINT FROM tc ORDER BY n DESC, crimeType LIMIT 1)
UNION ALL (SELECT 'least_common_type', crimeType, n::BIGINT FROM tc ORDER BY n, crimeType LIMIT 1)""",
)
