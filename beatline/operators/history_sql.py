"""Reference SQL (DuckDB) for status histories, subtotals and unusual months: each states its result the plain way."""

from beatline.operators.sql_parts import FEED_CTES, missing_to_null, query

_PUBLISHED = f"""published AS (
  SELECT {missing_to_null('r.crime_id')} AS crimeID, {missing_to_null('r.outcome_type')} AS status, r.month, NULL AS crimeType, x.modified_at, 1 AS filed
  FROM outcome_records r JOIN feedfiles f ON r.file_id = f.file_id AND f.feed = 'outcomes' JOIN feed_files x ON x.file_id = r.file_id
  UNION ALL
  SELECT {missing_to_null('r.crime_id')}, {missing_to_null('r.last_outcome_category')}, NULL, {missing_to_null('r.crime_type')}, x.modified_at, 0
  FROM street_records r JOIN feedfiles f ON r.file_id = f.file_id AND f.feed = 'street' JOIN feed_files x ON x.file_id = r.file_id),
known AS (SELECT DISTINCT * FROM published WHERE crimeID IS NOT NULL AND status IS NOT NULL),
moments AS (SELECT DISTINCT crimeID, modified_at AS moment FROM known),
statuses AS (
  SELECT m.crimeID, m.moment, k.status FROM moments m JOIN known k ON k.crimeID = m.crimeID AND k.modified_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.crimeID, m.moment
    ORDER BY k.filed DESC, k.month DESC, k.modified_at DESC, k.crimeType NULLS LAST, k.status) = 1),
changes AS (
  SELECT * FROM statuses QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY crimeID ORDER BY moment)),
history AS (
  SELECT crimeID, status, moment AS valid_from, lead(moment) OVER (PARTITION BY crimeID ORDER BY moment) AS valid_to FROM changes)"""

INCIDENT_STATUS_HISTORY_SQL = query(FEED_CTES, _PUBLISHED, select="SELECT crimeID, status, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to FROM history")

STATUSES_OVER_TIME_SQL = query(
    FEED_CTES, _PUBLISHED,
    """bounds AS (SELECT min(valid_from) AS lo, max(valid_from) AS hi FROM history)""",
    """days AS (
  SELECT unnest(generate_series(date_trunc('month', lo), hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of, lo, hi FROM bounds)""",
    select="""SELECT as_of::DATE AS as_of, status, count(*)::BIGINT AS incidents
FROM days JOIN history ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
WHERE as_of >= lo AND as_of < hi + INTERVAL 1 MONTH AND as_of - INTERVAL 1 MONTH < hi GROUP BY ALL""",
)

_SCAN = f"""scan AS (
  SELECT f.districtName, r.month, {missing_to_null('r.crime_type')} AS crimeType, {missing_to_null('r.crime_id')} AS crime_id
  FROM street_records r JOIN feedfiles f ON r.file_id = f.file_id AND f.feed = 'street')"""

CRIME_SUBTOTALS_SQL = query(
    FEED_CTES, _SCAN,
    select="""SELECT districtName, month, crimeType, grouping(districtName) = 1 AS all_districts, grouping(month) = 1 AS all_months,
       grouping(crimeType) = 1 AS all_types, count(*)::BIGINT AS number_of_crimes, count(DISTINCT crime_id)::BIGINT AS distinct_ids
FROM scan GROUP BY CUBE (districtName, month, crimeType)""",
)

UNUSUAL_MONTHS_SQL = query(
    FEED_CTES, _SCAN,
    """calendar AS (
  SELECT strftime(unnest(generate_series(strptime(min(month), '%Y-%m'), strptime(max(month), '%Y-%m'), INTERVAL 1 MONTH)), '%Y-%m') AS month FROM scan)""",
    """counts AS (
  SELECT d.districtName, c.month, count(DISTINCT s.crime_id)::BIGINT AS incidents
  FROM (SELECT DISTINCT districtName FROM scan) d CROSS JOIN calendar c
  LEFT JOIN scan s ON s.districtName = d.districtName AND s.month = c.month GROUP BY ALL)""",
    """before AS (
  SELECT *, list(incidents) OVER (PARTITION BY districtName ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS past FROM counts)""",
    """centred AS (SELECT *, CASE WHEN len(past) >= 3 THEN list_median(past) END AS expected FROM before)""",
    """spreads AS (
  SELECT *, CASE WHEN expected IS NOT NULL THEN greatest(list_median(list_transform(past, lambda n: abs(n - expected))), 1.0) END AS spread FROM centred)""",
    select="""SELECT districtName, month, incidents, expected::DOUBLE AS expected, spread::DOUBLE AS spread,
       abs(incidents - expected) > 4.5 * spread AS unusual FROM spreads""",
)
