"""Shared ids, crime types at one place and refreshed stores, on rows made up for the test."""

import math
import random
from itertools import combinations

from beatline import jobs
from beatline.operators import overlaps as O
from beatline.schema import STRUCTURED_SCHEMA


def test_shared_ids_are_near_the_exact_numbers(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ids = {}
    for job in (jobs.project_street, jobs.project_outcomes):
        for row in job(spark, data_dir).where("crimeID is not null").select("sourceDir", "crimeID").distinct().collect():
            ids.setdefault(row.sourceDir, set()).add(row.crimeID)
    exact = {(a, b): (len(ids[a] | ids[b]), len(ids[a] & ids[b])) for a, b in combinations(sorted(ids), 2) if a.split("/")[0] == b.split("/")[0]}
    found = {(r.folder_a, r.folder_b): r for r in jobs.shared_folder_ids(spark, data_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k].total_ids - total) <= 0.03 * total and abs(found[k].shared_ids - shared) <= 0.01 * total for k, (total, shared) in exact.items())


def test_a_new_folder_is_compared_by_saved_sketches(spark, tmp_path):
    path = str(tmp_path / "sketches")
    for rows in ([("u/a", "1"), ("u/a", "2"), ("v/a", "1"), ("u/c", None)], [("u/b", "2"), ("u/b", "3"), ("u/a", "4")]):
        O.save_folder_sketches(spark.createDataFrame(rows, "sourceDir string, crimeID string"), path)
    assert [tuple(r) for r in O.shared_folder_ids(spark, path).collect()] == [("u/a", "u/b", 4.0, 1.0)]


def test_sets_of_types_equal_a_count_of_all_subsets(spark):
    r = random.Random(6)
    rows = [(None, "x", float(r.randrange(150)), 0.0, r.choice("AABBBCDEFG"), None) for _ in range(600)] + [(None, "x", None, 0.0, "A", None), (None, "x", 1.0, -0.0, None, None)]
    places = {}
    for row in rows:
        if row[2] is not None and row[4]:
            places.setdefault(row[2], set()).add(row[4])
    share = lambda types: sum(types <= own for own in places.values()) / len(places)
    subsets = [set(s) for n in range(1, 8) for s in combinations("ABCDEFG", n)]
    expected = {tuple(sorted(s)): (share(s), share(s) / math.prod(share({t}) for t in s)) for s in subsets if 50 * round(share(s) * len(places)) >= len(places)}
    found = {tuple(r.types): r for r in O.crime_types_together(spark.createDataFrame(rows, STRUCTURED_SCHEMA)).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k].share, s) and math.isclose(found[k].lift, lift) and found[k].places == round(s * len(places)) for k, (s, lift) in expected.items())
    assert O.crime_types_together(spark.createDataFrame([], STRUCTURED_SCHEMA)).count() == 0
