"""Many texts at once as numpy arrays: spans, hashes and runs of values.

The operators that read whole texts work on a group of texts joined into one
array, so the cost per character is that of a few numpy passes and Python
touches only distinct words. Groups hold a bounded number of characters. A
longer text forms a group of its own and is taken in parts, so a worker's memory
does not grow with it but for what is kept of each word.
"""

from __future__ import annotations

import ctypes
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

GROUP_CHARS = 500_000
#: Encoding looks up each distinct word of a group once, so it gains from larger groups.
ENCODING_CHARS = 2_000_000

#: Where a long text may be cut without cutting a word: at ASCII white space after another sign.
WORD_GAP = re.compile(r"(?<=\S)[ \t-\r]")

#: Values hashed at a time.
HASHED_UNITS = 32_768

_BASE = np.uint64(0x9E3779B97F4A7C15)


def texts_of(column: pa.Array, rows: int = 256) -> Iterator[str]:
    """The texts of an Arrow column, null as empty; few of them are Python strings at a time."""
    for i in range(0, len(column), rows):
        yield from (text or "" for text in column.slice(i, rows).to_pylist())


def text_groups(texts: Iterable[str], size: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``size`` characters; a longer text comes alone."""
    group: list[str] = []
    chars = 0
    for text in texts:
        if group and chars + len(text) > size:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group
    _give_back_memory()


def text_parts(text: str, cut: re.Pattern, size: int = GROUP_CHARS) -> Iterator[str]:
    """A long text in parts, each cut where ``cut`` first matches after ``size`` characters; nothing is lost between them."""
    start = 0
    while len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def _give_back_memory() -> None:
    """Return freed memory to the system: workers outlive their tasks and share their executor's memory."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts when runs of these lengths follow each other, and where the last ends."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``units``; spans are sorted, not empty and do not overlap.

    A span's hash depends on its values and length alone, not on its place.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # A few spans at a time, so that their values stay in the processor's cache.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(starts[0], starts[-1] + 1, HASHED_UNITS)), len(starts)))
    return np.concatenate([_span_hashes(units[: ends[b - 1]], starts[a:b], ends[a:b]) for a, b in itertools.pairwise(cuts.tolist())])


def _span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = np.arange(starts[0], len(units), dtype=np.int64)
    at -= np.repeat(starts, np.diff(np.append(starts, len(units))))
    # Each place and value gives a number of its own; mixed, their sum tells regular words apart as well.
    terms = at.view(np.uint64)
    terms *= _BASE
    terms += units[starts[0] :]
    values = mix(terms)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    # Sums wrap around at 2^64, and so do their differences: each is the sum over one span.
    return mix(sums[ends - starts[0]] - sums[starts - starts[0]] + (ends - starts).astype(np.uint64) * _BASE)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its group, and for each group where it first occurs."""
    codes, values = pd.factorize(hashes)
    first = np.empty(len(values), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def gather_runs(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``picks``, one after another; run i of ``values`` lies from ``offsets[i]`` to ``offsets[i + 1]``."""
    lengths = np.diff(offsets)[picks]
    at = np.arange(int(lengths.sum()), dtype=np.int64)
    at += np.repeat(offsets[:-1][picks] - offsets_of(lengths)[:-1], lengths)
    return values[at]
