"""Comparing rows: multisets of canonical tuples, and Spark results with DuckDB's."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("feed_files", "street_records", "outcome_records", "stored_crimes", "structured_rows")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project's tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _canon(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (3, repr(round(value, 9)))
    if isinstance(value, int):
        return (3, repr(round(float(value), 9)))
    if isinstance(value, (list, tuple)):
        return (4, repr([_canon(v) for v in value]))
    return (5, str(value))


def row_bag(rows) -> Counter:
    """Rows as a multiset of canonical tuples: order-free, repeats counted, floats to nine places."""
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = con.execute(sql)
    expected_columns = [d[0] for d in result.description]
    expected = row_bag(result.fetchall())
    assert spark_df.columns == expected_columns
    actual = row_bag(tuple(r) for r in spark_df.collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )


def shuffles_by_key(df) -> int:
    """How often the plan of ``df`` shuffles rows by key when no table is small enough to be broadcast unasked."""
    conf = df.sparkSession.conf
    # Pruning partitions at runtime would show the plan of the smaller side twice.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        for name, value in before.items():
            conf.set(name, value)
