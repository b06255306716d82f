"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy with nulls and repeats).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from beatline.session import build_session
from golden_tree import build_tree


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        "local[4]",
        app_name="beatline-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tree(spark):
    """The hand-built upload tree of ``golden_tree``."""
    return build_tree(spark)


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 table folders")
    return root.rstrip("/")
