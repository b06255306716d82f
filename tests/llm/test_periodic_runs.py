"""Periodic runs against a search that tries every period."""

import random

import pytest
from pyspark.sql import functions as F

from beatline.llm.periodic_runs import periodic_runs, run_digests, runs_of_texts


def every_period(words, least_length, least_repeats):
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            shorter = any(own[p:] == own[:-p] for p in range(1, period))
            if end > start and length >= max(least_length, least_repeats * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least_length, least_repeats", [(24, 3), (6, 2), (8, 3), (2, 2)])
def test_equals_a_search_of_every_period(least_length, least_repeats):
    r = random.Random(least_length)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(r.randint(0, 6)):
            phrase = r.choices("abc", k=r.randint(1, 7))
            words += r.choice([phrase, (phrase * 40)[: r.randint(1, 40)], words[-r.randint(1, 20) :]])
        texts.append(words)
    found = runs_of_texts([" ".join(words) for words in texts], least_length, least_repeats)
    for words, (runs, collapsed) in zip(texts, found):
        assert runs == every_period(words, least_length, least_repeats)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts_and_digests(spark):
    texts = [None, "", " \n\t", "a " * 24, "x " + "no break é " * 12 + "y", "a b " * 11 + "a", "a\x0bb\n" * 100_000]
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in enumerate(texts)], "id int, text string, runs int, period string")
    found = docs.select("id", periodic_runs(F.col("text")).alias("found"))
    rows = {r["id"]: r for r in found.select("id", "found.collapsed", *run_digests(F.col("found"))).collect()}
    shown = {i: (r["collapsed"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for i, r in rows.items()}
    assert shown == {
        **{i: ("", 0, None, None, None, None) for i in (0, 1, 2)},
        3: ("a", 1, 0, 24, 1, 24000),
        4: ("x no break é y", 1, 1, 24, 2, 12000),
        5: (("a b " * 11 + "a"), 0, None, None, None, None),
        6: ("a b", 1, 0, 200_000, 2, 100_000_000),
    }
    assert all(r["runs_sha256"] and r["collapsed_sha256"] for r in rows.values())


def test_one_repeat_is_refused():
    with pytest.raises(ValueError):
        periodic_runs(F.lit("a"), least_repeats=1)
