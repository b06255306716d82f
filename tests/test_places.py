"""Near repeats and hot spots against plain comparisons of all incidents and points, made up for the test."""

import math
import random
from collections import Counter
from itertools import combinations

from row_helpers import row_bag

from beatline.operators import places as P
from beatline.schema import STRUCTURED_SCHEMA


def _apart(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * P.EARTH_RADIUS * math.asin(math.sqrt(h))


def _points(seed, n, size=0.02):
    """Some points in a town, and two beside the date line."""
    r = random.Random(seed)
    return [(round(51 + r.uniform(0, size), 5), round(r.uniform(0, size), 5)) for _ in range(n)] + [(10.0, 179.9995), (10.0, -179.9995)]


def test_near_repeats_equal_all_pairs(spark):
    r = random.Random(1)
    points = _points(2, 40)
    incidents = [(str(i), r.choice("AB"), r.randrange(1, 10), r.choice(points)) for i in range(300)] + [("x", "C", 1, points[0]), ("x", "A", 1, points[0])]
    rows = [(i, kind, f"2021-{month:02d}", str(lat), str(lon)) for i, kind, month, (lat, lon) in incidents]
    street = spark.createDataFrame(rows + rows[:50] + [(None, "A", "2021-01", "1", "1"), ("y", "A", "2021-01", "NA", "1")], "crime_id string, crime_type string, month string, latitude string, longitude string")
    expected = []
    for kind in "AB":
        pairs = Counter()
        for (_, _, m, p), (_, _, n, q) in combinations([i for i in incidents if i[1] == kind], 2):
            pairs[0 if p == q else next((d for d in (200, 400) if _apart(p, q) <= d), None), abs(m - n)] += 1
        for metres in P.DISTANCES:
            for lag in range(4):
                at_distance, at_lag = sum(n for (d, _), n in pairs.items() if d == metres), sum(n for (_, k), n in pairs.items() if k == lag)
                expected.append((kind, metres, lag, pairs[metres, lag], at_distance * at_lag / pairs.total()))
    assert row_bag(P.near_repeat_incidents(street).collect()) == row_bag(expected)
    assert P.near_repeat_incidents(street.limit(0)).count() == 0


def test_hot_spots_equal_a_plain_clustering(spark):
    r = random.Random(3)
    points = _points(4, 120, 0.1)
    rows = [(None, "x", *r.choice(points[: 1 + r.randrange(len(points))]), r.choice(["A", "B", None]), None) for _ in range(2000)]
    weights = Counter(row[2:4] for row in rows)
    near = {p: [q for q in weights if q != p and _apart(p, q) <= 500] for p in weights}
    dense = {p for p in weights if weights[p] + sum(weights[q] for q in near[p]) >= 0.02 * len(rows)}
    area = {p: p for p in dense}
    for _ in dense:
        area = {p: min([area[p], *(area[q] for q in near[p] if q in dense)]) for p in dense}
    for p in weights.keys() - dense:
        beside = [(_apart(p, q), q) for q in near[p] if q in dense]
        if beside:
            area[p] = area[min(beside)[1]]
    expected = []
    for spot in set(area.values()):
        members = [p for p in area if area[p] == spot]
        types = Counter(row[4] for row in rows if row[2:4] in members and row[4])
        top = min((p for p in members if p in dense), key=lambda p: (-weights[p], p))
        expected.append((*top, len(members), sum(weights[p] for p in members), min(types, key=lambda t: (-types[t], t), default=None)))
    assert len(expected) > 3 and any(p not in dense for p in area)
    found = P.crime_hot_spots(spark.createDataFrame(rows, STRUCTURED_SCHEMA), least_share=0.02)
    assert row_bag(found.collect()) == row_bag(expected)
    assert P.crime_hot_spots(spark.createDataFrame([], STRUCTURED_SCHEMA)).count() == 0
