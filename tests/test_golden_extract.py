"""The extract, its diagnostics and the incremental refresh on the hand-built tree of ``golden_tree``."""

from __future__ import annotations

from row_helpers import row_bag, shuffles_by_key
from golden_tree import APR, EXPECTED, MAY

from beatline.operators import analytics as A
from beatline.operators import diagnostics as D
from beatline.operators import feeds as FD
from beatline.operators.reconcile import reconcile
from beatline.plans.extract import build_structured
from beatline.sources.tables import FeedTables


def test_extract_gives_the_worked_rows(tree):
    assert row_bag(build_structured(tree).collect()) == row_bag(EXPECTED)


def test_extract_ignores_repeated_input_rows(tree):
    doubled = FeedTables(tree.files, tree.street.unionAll(tree.street), tree.outcomes.unionAll(tree.outcomes))
    assert row_bag(build_structured(doubled).collect()) == row_bag(EXPECTED)


def test_manifest_keeps_contained_slug_separate_and_header_only_file_absent(tree):
    rows = {(r.folder, r.districtName): (r.has_street, r.has_outcomes) for r in FD.feed_manifest(tree).collect()}
    assert rows[(APR, "eastmoor")] == (True, False)
    assert rows[(APR, "north eastmoor")] == (False, True)
    assert rows[(APR, "zennor")] == (False, True)
    assert rows[(APR, "city of wexbridge")] == (True, True)
    assert rows[(MAY, "city of wexbridge")] == (False, True)


def test_skipped_files_are_the_stray_and_other_kinds(tree):
    skipped = {(r.file_id, r.kind) for r in FD.skipped_files(tree.files).collect()}
    assert skipped == {(5, "notes.txt"), (7, "search")}


def test_diagnostics_explain_the_rows(tree):
    street, outcomes = FD.projected_feeds(tree, with_pairing=True)
    mismatches = [tuple(r) for r in D.coordinate_mismatches(street, outcomes).collect()]
    assert mismatches == [(APR, "city of wexbridge", "c3", 1, 1)]
    cross = [tuple(r) for r in D.cross_folder_outcomes(street, outcomes).collect()]
    assert cross == [("c1", "city of wexbridge", MAY, 1, 1)]
    dropped = [tuple(r) for r in D.id_less_rows_dropped(street, outcomes).collect()]
    assert dropped == [(APR, "city of wexbridge", 1, 1)]


def test_fan_out_is_reported(tree):
    multi = {r.crimeID: (r.rows, r.districts) for r in A.multi_outcome_crimes(build_structured(tree)).collect()}
    assert multi == {"c1": (3, 1), "c3": (2, 1)}


def test_feeds_are_matched_and_made_distinct_with_one_shuffle(spark):
    columns = "sourceDir string, crimeID string, districtName string, latitude double, longitude double, lastOutcome string, paired boolean"
    street = spark.createDataFrame([
        ("a", "1", "x", 0.0, 1.0, "Open", True, "Arson"), ("b", "1", "x", -0.0, 1.0, "Open", True, "Arson"), ("a", "1", "x", None, 1.0, "Open", True, "Drugs"),
        (None, "2", "x", 1.0, 1.0, "Open", True, "Arson"), ("c", None, "x", 1.0, 1.0, None, False, "Arson"), ("a", None, "x", 1.0, 1.0, None, True, "Arson"),
    ], columns + ", crimeType string")
    outcomes = spark.createDataFrame([
        ("a", "1", "x", -0.0, 1.0, "Fined", True), ("a", "1", "x", 0.0, 1.0, None, True), ("a", "1", "x", None, 1.0, "Charged", True), (None, "2", "x", 1.0, 1.0, "Fined", True)
    ], columns)
    dataset = reconcile(street, outcomes)
    assert row_bag(dataset.collect()) == row_bag([
        ("1", "x", 0.0, 1.0, "Arson", "Fined"), ("1", "x", 0.0, 1.0, "Arson", "Open"), ("1", "x", None, 1.0, "Drugs", "Charged"),
        ("2", "x", 1.0, 1.0, "Arson", "Open"), ("2", "x", 1.0, 1.0, None, "Fined"), (None, "x", 1.0, 1.0, "Arson", None),
    ])
    assert shuffles_by_key(dataset) == 1
