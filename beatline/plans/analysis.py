"""The four questions of the report, over any structured dataset.

1. Where do most incidents occur?  -> ``chart_series(ds, 'district')``, ``top_district``
2. Which types lead and trail there? -> ``top_district_type_extremes``
3. Which types lead and trail overall? -> ``chart_series(ds, 'type')``, ``type_extremes``
4. Per district, the leading and trailing types -> ``count_by_district_type``,
   ``district_column_max`` / ``district_column_min`` (the column-wise tables, type and count
   taken independently) and ``most_common_type_per_district`` /
   ``least_common_type_per_district`` (each type with its own count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.operators import analytics as A


def report_tables(ds: DataFrame) -> dict[str, DataFrame]:
    """Every table of the report, keyed by name; all lazy, all reading one shared count of the data."""
    ds = A.share_counts(ds)
    return {
        "chart_data": A.chart_data(ds),
        "insights": A.insights(ds),
        "count_by_district_type": A.count_by_district_type(ds),
        "district_column_max": A.district_column_max(ds),
        "district_column_min": A.district_column_min(ds),
        "rank_district_extremes": A.rank_district_extremes(ds),
        "district_report": A.district_report(ds),
    }


def report_as_one_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables stacked into one frame of (table, row as JSON), for one write or one look."""
    parts = [df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns)).alias("row")) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
