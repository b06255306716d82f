"""Periodic runs: stretches of a text in which a phrase follows itself again and again.

A run is a longest possible stretch of words with a smallest period q: words q
apart are the same. It is found where two suffixes of the text, q words apart,
agree for a while. Suffixes are united into classes by decreasing length of
their common prefix (LCP), as Kruskal's method unites nodes by weight. Each
class keeps its positions in order. Two positions that become neighbours in a
class at a distance within the LCP seed a run: any shorter period would have put
another position between them.

Runs need a least length and a least number of repeats, so their seeds share a
number of words. Only positions whose next words occur twice in the text are
looked at, which leaves few in most texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.llm.arrays import mix, offsets_of, text_groups

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _repeated_windows(codes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Where a window of ``size`` words, a power of two, begins that occurs elsewhere in the same text."""
    hashes = mix(codes.astype(np.uint64) + mix(owner.astype(np.uint64)))
    step = 1
    while step < size:
        hashes = mix(hashes[:-step]) + hashes[step:]
        step *= 2
    inside = owner[: len(hashes)] == owner[size - 1 :]
    return np.flatnonzero(pd.Series(hashes).duplicated(keep=False).to_numpy() & inside)


def _neighbouring_suffixes(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``places`` in sorted order, and the LCP of each two neighbours."""
    n = len(codes)
    ranks = [np.append(codes + 1, 0)]
    while ranks[-1].max() < n:  # until no two suffixes look the same
        step = 2 ** (len(ranks) - 1)
        if step >= n:
            break
        after = np.zeros(n + 1, dtype=np.int64)
        after[:-step] = ranks[-1][step:]
        ranks.append(np.unique(ranks[-1].astype(np.int64) * (n + 1) + after, return_inverse=True)[1].astype(np.int32))
    order = places[np.argsort(ranks[-1][places], kind="stable")]
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(left, n)] == ranks[level][np.minimum(right, n)]
        left[same] += 2**level
        right[same] += 2**level
    return order, left - order[:-1]


def find_runs(codes: np.ndarray, places: np.ndarray, least_common: int, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs of one text as (start, length, period), by start, then period.

    ``codes`` stand for the words, from 0 on. ``places`` holds every position whose next ``least_common``
    words occur elsewhere in the text too; runs have no seeds at other positions.
    """
    order, common = _neighbouring_suffixes(codes, places)
    edges = np.flatnonzero(common >= least_common)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    words, suffixes = codes.tolist(), order.tolist()
    n = len(words)
    above = list(range(len(suffixes)))
    members = [[place] for place in suffixes]

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    found = set()
    for lcp, level in groupby(zip(common[edges].tolist(), edges.tolist()), key=lambda edge: edge[0]):
        moved = []
        for _, edge in level:
            small, large = root(edge), root(edge + 1)
            if len(members[small]) > len(members[large]):
                small, large = large, small
            above[small] = large
            for place in members[small]:
                insort(members[large], place)
                moved.append((place, large))
            members[small] = []
        # Only when all classes of this LCP are united is it known which positions are neighbours.
        for place, at in moved:
            ordered = members[root(at)]
            i = bisect_left(ordered, place)
            for a, b in zip(ordered[max(0, i - 1) : i + 1], ordered[max(1, i) : i + 2]):
                period = b - a
                length = period + lcp
                if length < least_length or length < least_repeats * period:
                    continue
                if (a == 0 or words[a - 1] != words[b - 1]) and (b + lcp == n or words[a + lcp] != words[b + lcp]):
                    found.add((a, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[str], least_length: int, least_repeats: int) -> list[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs, and the text without what they repeat."""
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    bounds = offsets_of(np.fromiter(map(len, split), np.int64, len(split)))
    words = np.empty(bounds[-1], dtype=object)
    words[:] = list(chain.from_iterable(split))
    codes = pd.factorize(words)[0]
    # A run of length l and period q has a seed with l - q words in common, which is this many at least.
    least_common = -(-least_length * (least_repeats - 1) // least_repeats)
    window = 1 << (least_common.bit_length() - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    places = _repeated_windows(codes, owner, window) if len(codes) >= window else np.zeros(0, np.int64)
    cuts = np.searchsorted(places, bounds)
    out = []
    for i, own in enumerate(split):
        runs = []
        if cuts[i + 1] > cuts[i]:
            start, end = bounds[i], bounds[i + 1]
            own_codes = pd.factorize(codes[start:end])[0]
            runs = find_runs(own_codes, places[cuts[i] : cuts[i + 1]] - start, least_common, least_length, least_repeats)
        if runs:
            kept = np.ones(len(own), dtype=bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            own = words[bounds[i] : bounds[i + 1]][kept].tolist()
        out.append((runs, b" ".join(own).decode("utf-8", "surrogatepass")))
    return out


def periodic_runs(text: Column, least_length: int = 24, least_repeats: int = 3) -> Column:
    """A struct for each text of a column: ``runs``, an array of start, length and period, and ``collapsed``.

    Words are runs of characters other than ASCII white space, numbered from 0. Runs have at least
    ``least_length`` words and ``least_repeats`` (2 or more) periods, and come by start, then period.
    ``collapsed`` holds the words, joined by blanks, without those that any run contains after its
    first period. Null, empty and blank texts have no runs and an empty ``collapsed``. A text is
    always read whole; a very long one takes about 10 bytes of memory for each character.
    """
    if least_repeats < 2:
        raise ValueError("a run needs two repeats at least")

    @F.arrow_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            found, collapsed = [], []
            for group in text_groups([x or "" for x in batch.to_pylist()]):
                for own, rest in runs_of_texts(group, least_length, least_repeats):
                    found.append([{"start": a, "length": b, "period": c} for a, b, c in own])
                    collapsed.append(rest)
            yield pa.StructArray.from_arrays([pa.array(found, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return runs(text)


def run_digests(found: Column) -> list[Column]:
    """Columns that sum up what ``periodic_runs`` gives: the number of runs, the run with the most periods, and digests.

    Of runs with equally many periods the one that starts first is shown, then that with the shortest
    period; without a run its columns are null.
    """
    runs = found["runs"]
    # Ratios of whole numbers of this size are equal as doubles only if they are equal.
    most = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"])))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return [
        F.size(runs).cast("long").alias("n_runs"),
        *(most[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(found["collapsed"], 256).alias("collapsed_sha256"),
    ]
