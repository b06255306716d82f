"""Collocations against a plain count of all phrases, and the counters they rest on."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from beatline.llm import quotient_filters as filters
from beatline.llm.arrays import text_parts
from beatline.llm.collocations import BREAKS, mine_collocations


def all_phrases(rows, least, longest, top, share):
    """What ``mine_collocations`` should give, from a count of every phrase."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in BREAKS.split(text):
            own = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(own)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inner = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[p] >= share * f[p[i:j]]}
        scored = []
        for p in set(candidates) - inner:
            score, _, left, right = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, longest, top, share", [(3, 5, 2000, 100), (2, 4, 10, 60), (4, 2, 5, 100)])
def test_equals_a_count_of_all_phrases(spark, least, longest, top, share):
    r = random.Random(least)
    words = ["a", "b", "The", "the", "é", "straße", "a.b", "x;", "\t", "\n", "\x0b", "  ", "日本", " ", "don't"]
    rows = [(" ".join(r.choices(words, k=r.randint(0, 40))), r.choice(["en", "de", None])) for _ in range(60)]
    rows += [rows[0]] * 3 + [(None, "en"), ("", "fr"), ("one two three one two three. ONE two three", "und")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, f int, ids string")
    found = mine_collocations(docs.repartition(3), least, longest, top, share)
    assert sorted(map(tuple, found.collect())) == all_phrases(rows, least, longest, top, share)


def test_table_without_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_long_texts_are_cut_between_phrases():
    text = "ab cd, " * 50 + "e" * 100
    parts = list(text_parts(text, BREAKS, 20))
    assert "".join(parts) == text and len(parts) == 17
    assert all(part[0] == "," for part in parts[1:])


@pytest.mark.parametrize("words, range_bits", [(1, 0), (1, 3), (3, 2)])
def test_merged_filters_hold_the_exact_counts(words, range_bits):
    r = np.random.default_rng(words)
    pool = r.integers(0, 2**64, (300, words), dtype=np.uint64)
    pool[:3, 0] = 0, 1, 2**64 - 1
    expected, parts = Counter(), defaultdict(list)
    for _ in range(4):
        keys = pool[r.integers(0, 300, 1000) // r.integers(1, 20, 1000)]
        expected.update(map(tuple, keys.tolist()))
        permuted, counts = filters.count(filters.permute(keys))
        numbers = filters.ranges_of(permuted, range_bits)
        for number in np.unique(numbers).tolist():
            at = numbers == number
            parts[number].append(filters.pack(permuted[at], counts[at], range_bits))
    found = {}
    for number, own in parts.items():
        keys, counts = filters.merge(own, number, range_bits)
        found |= dict(zip(map(tuple, filters.restore(keys).tolist()), counts.tolist()))
    assert found == expected
