"""Reference SQL (DuckDB) for the upload-tree jobs: file classification, scans, projections and the extract.

Written the plain way over ``feed_files``, ``street_records`` and
``outcome_records`` registered as views: the extract joins everything first
and drops id-less rows of paired groups afterwards, an independent
statement of what the Spark plan computes.
"""

from beatline.operators.sql_parts import FEED_CTES, number, query

_REQUIRED = """required AS (
  SELECT 'street' AS feed, unnest(['Crime ID', 'Longitude', 'Latitude', 'Crime type', 'Last outcome category']) AS col
  UNION ALL
  SELECT 'outcomes', unnest(['Crime ID', 'Longitude', 'Latitude', 'Outcome type']))"""
_UNION = """tagged AS (
  SELECT 'street' AS feed, sourceDir, crimeID, districtName, latitude, longitude, crimeType, lastOutcome FROM street
  UNION ALL
  SELECT 'outcomes', sourceDir, crimeID, districtName, latitude, longitude, NULL, lastOutcome FROM outcomes)"""
_JOIN_IDS = """id_joined AS (
  SELECT coalesce(s.sourceDir, o.sourceDir) AS sourceDir, coalesce(s.districtName, o.districtName) AS districtName,
         coalesce(s.crimeID, o.crimeID) AS crimeID,
         coalesce(s.latitude, o.latitude) AS latitude, coalesce(s.longitude, o.longitude) AS longitude,
         s.crimeType, s.lastOutcome AS street_outcome, o.lastOutcome AS outcomes_outcome,
         s.sourceDir IS NOT NULL AS in_street, o.sourceDir IS NOT NULL AS in_outcomes
  FROM (SELECT * FROM street WHERE crimeID IS NOT NULL) s
  FULL OUTER JOIN (SELECT * FROM outcomes WHERE crimeID IS NOT NULL) o
    ON s.sourceDir = o.sourceDir AND s.districtName = o.districtName AND s.crimeID = o.crimeID
   AND s.latitude IS NOT DISTINCT FROM o.latitude AND s.longitude IS NOT DISTINCT FROM o.longitude)"""

_RECORD_COLUMNS = "r.crime_id, r.month, r.reported_by, r.falls_within, r.longitude, r.latitude, r.location, r.lsoa_code, r.lsoa_name"

DISTRICT_FROM_FILENAME_SQL = query(FEED_CTES, select="SELECT file_id, slug, districtName FROM files")

KIND_FROM_FILENAME_SQL = query(FEED_CTES, select="SELECT file_id, kind FROM files")

ROUTE_BY_KIND_SQL = query(
    FEED_CTES,
    """row_counts AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT file_id FROM street_records UNION ALL SELECT file_id FROM outcome_records) GROUP BY file_id)""",
    select="""SELECT f.file_id, f.kind AS fileType,
       CASE WHEN f.kind IN ('street', 'outcomes') THEN f.kind END AS feed, coalesce(c.n, 0)::BIGINT AS rows
FROM files f LEFT JOIN row_counts c USING (file_id)""",
)

SKIPPED_FILES_SQL = query(
    FEED_CTES,
    select="SELECT file_id, folder, file_name, kind FROM files WHERE file_id NOT IN (SELECT file_id FROM feedfiles)",
)

VALIDATE_FEED_HEADERS_SQL = query(
    FEED_CTES, _REQUIRED,
    select="""SELECT f.file_id, f.folder, f.file_name, r.col AS missing_column
FROM feedfiles f JOIN required r ON r.feed = f.feed
WHERE f.header IS NULL OR NOT list_contains(f.header, r.col)""",
)

FEED_MANIFEST_SQL = query(
    FEED_CTES,
    select="SELECT folder, districtName, has_street, has_outcomes, has_street AND has_outcomes AS paired FROM manifest",
)

SCAN_STREET_FEED_SQL = query(
    FEED_CTES,
    select=f"""SELECT r.file_id, f.folder, f.file_name, f.districtName, {_RECORD_COLUMNS},
       r.crime_type, r.last_outcome_category, r.context
FROM street_records r JOIN feedfiles f ON r.file_id = f.file_id AND f.feed = 'street'""",
)

SCAN_OUTCOMES_FEED_SQL = query(
    FEED_CTES,
    select=f"""SELECT r.file_id, f.folder, f.file_name, f.districtName, {_RECORD_COLUMNS}, r.outcome_type
FROM outcome_records r JOIN feedfiles f ON r.file_id = f.file_id AND f.feed = 'outcomes'""",
)

PROJECT_STREET_SQL = query(FEED_CTES, select="SELECT * FROM street")

PROJECT_OUTCOMES_SQL = query(FEED_CTES, select="SELECT * FROM outcomes")

UNION_FEEDS_BY_NAME_SQL = query(FEED_CTES, _UNION, select="SELECT * FROM tagged")

SELECT_CANONICAL_SQL = query(
    FEED_CTES, _UNION, select="SELECT crimeID, districtName, latitude, longitude, crimeType, lastOutcome FROM tagged"
)

UNPAIRED_ROWS_SQL = query(
    FEED_CTES, _UNION,
    select="""SELECT t.* FROM tagged t JOIN manifest m ON t.sourceDir = m.folder AND t.districtName = m.districtName
WHERE NOT (m.has_street AND m.has_outcomes)""",
)

DROP_MISSING_ID_SQL = query(
    FEED_CTES, _UNION,
    select="""SELECT t.* FROM tagged t JOIN manifest m ON t.sourceDir = m.folder AND t.districtName = m.districtName
WHERE m.has_street AND m.has_outcomes AND t.crimeID IS NOT NULL""",
)

JOIN_FEEDS_SQL = query(FEED_CTES, _JOIN_IDS, select="SELECT * FROM id_joined")

RESOLVE_OUTCOME_SQL = query(
    FEED_CTES, _JOIN_IDS,
    select="""SELECT sourceDir, districtName, crimeID, latitude, longitude, crimeType,
       coalesce(outcomes_outcome, street_outcome) AS lastOutcome FROM id_joined""",
)

EXTRACT_STRUCTURED_DATASET_SQL = query(FEED_CTES, select="SELECT * FROM extracted")

ID_LESS_ROWS_DROPPED_SQL = query(
    FEED_CTES, _UNION,
    select="""SELECT t.sourceDir, t.districtName,
       count(*) FILTER (WHERE t.feed = 'street')::BIGINT AS street_dropped,
       count(*) FILTER (WHERE t.feed = 'outcomes')::BIGINT AS outcomes_dropped
FROM tagged t JOIN manifest m ON t.sourceDir = m.folder AND t.districtName = m.districtName
WHERE m.has_street AND m.has_outcomes AND t.crimeID IS NULL
GROUP BY t.sourceDir, t.districtName""",
)

COORDINATE_MISMATCHES_SQL = query(
    FEED_CTES,
    """sc AS (SELECT sourceDir, districtName, crimeID, count(*) AS n FROM street WHERE crimeID IS NOT NULL GROUP BY ALL)""",
    """oc AS (SELECT sourceDir, districtName, crimeID, count(*) AS n FROM outcomes WHERE crimeID IS NOT NULL GROUP BY ALL)""",
    select="""SELECT sc.sourceDir, sc.districtName, sc.crimeID, sc.n::BIGINT AS street_rows, oc.n::BIGINT AS outcome_rows
FROM sc JOIN oc USING (sourceDir, districtName, crimeID)
WHERE NOT EXISTS (
  SELECT 1 FROM street s JOIN outcomes o
    ON s.sourceDir = o.sourceDir AND s.districtName = o.districtName AND s.crimeID = o.crimeID
   AND s.latitude IS NOT DISTINCT FROM o.latitude AND s.longitude IS NOT DISTINCT FROM o.longitude
  WHERE s.sourceDir = sc.sourceDir AND s.districtName = sc.districtName AND s.crimeID = sc.crimeID)""",
)

CROSS_FOLDER_OUTCOMES_SQL = query(
    FEED_CTES,
    """sf AS (SELECT DISTINCT crimeID, districtName, sourceDir FROM street WHERE crimeID IS NOT NULL)""",
    """oc AS (SELECT crimeID, districtName, sourceDir, count(*) AS n FROM outcomes WHERE crimeID IS NOT NULL GROUP BY ALL)""",
    select="""SELECT oc.crimeID, oc.districtName, oc.sourceDir, oc.n::BIGINT AS outcome_rows,
       (SELECT count(*) FROM sf WHERE sf.crimeID = oc.crimeID AND sf.districtName = oc.districtName)::BIGINT AS street_folders
FROM oc
WHERE NOT EXISTS (SELECT 1 FROM sf WHERE sf.crimeID = oc.crimeID AND sf.districtName = oc.districtName AND sf.sourceDir = oc.sourceDir)
  AND EXISTS (SELECT 1 FROM sf WHERE sf.crimeID = oc.crimeID AND sf.districtName = oc.districtName)""",
)

MULTI_OUTCOME_CRIMES_SQL = query(
    FEED_CTES,
    select="""SELECT crimeID, count(*)::BIGINT AS rows, count(DISTINCT districtName)::BIGINT AS districts
FROM extracted WHERE crimeID IS NOT NULL GROUP BY crimeID HAVING count(*) > 1""",
)

PARSE_FIELDS_SQL = (
    "SELECT longitude AS longitude_text, latitude AS latitude_text, "
    f"{number('longitude')} AS longitude, {number('latitude')} AS latitude FROM street_records"
)
