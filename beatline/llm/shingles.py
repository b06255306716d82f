"""Word shingles of texts and their HyperMinHash sketches.

A sketch has ``REGISTERS`` buckets. Each shingle's hash picks a bucket, and the
bucket keeps the smallest of the remaining bits in short form: the number of
leading zeros and the mantissa bits after them. An empty bucket borrows the
register of another one, chosen in the same order for every text, so two
sketches agree in a register about as often as the sets overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from beatline.llm.arrays import GROUP_CHARS, WORD_GAP, mix, offsets_of, span_hashes, text_parts

REGISTERS = 256
MANTISSA_BITS = 10
#: How often registers of unlike shingles agree: equal leading zeros by 1/3, then an equal mantissa.
CHANCE = 1 / (3 * 2**MANTISSA_BITS)
EMPTY = np.uint64(2**64 - 1)
DONORS = np.stack([np.random.default_rng(i).permutation(REGISTERS) for i in range(64)])

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x9, 0xE)]] = True


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 data starts, and its hash."""
    edges = np.diff(_BLANK[data].astype(np.int8), prepend=1, append=1)
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    return starts, span_hashes(data, starts, stops[: len(starts)])


def _whole_text(words: np.ndarray) -> np.uint64:
    """The one shingle of a text with fewer words than a shingle has."""
    value = words[:1].copy()
    for word in words[1:]:
        value = mix(value) + word
    return value[0] ^ np.uint64(len(words))


def long_shingle_set(text: str, size: int, part_chars: int = GROUP_CHARS) -> np.ndarray:
    """One text's distinct shingle hashes, as ``shingle_sets`` gives them in another order, with no more held than its words' hashes."""
    parts = (part.encode("utf-8", "surrogatepass").lower() for part in text_parts(text, WORD_GAP, part_chars))
    words = np.concatenate([_word_hashes(np.frombuffer(part, dtype=np.uint8))[1] for part in parts])
    if len(words) < size:
        return mix(np.array([_whole_text(words)] if len(words) else [], dtype=np.uint64))
    rolled = words[: len(words) - size + 1]
    for i in range(1, size):
        rolled = mix(rolled) + words[i : i + len(rolled)]
    return np.unique(mix(rolled))


def shingle_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes one text after another, and their offsets.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than ``size`` has one shingle of all its words; one without words has none.
    """
    if len(texts) == 1 and len(texts[0]) > GROUP_CHARS:
        hashes = long_shingle_set(texts[0], size)
        return hashes, np.array([0, len(hashes)])
    data = np.frombuffer(b" ".join(text.encode("utf-8", "surrogatepass").lower() for text in texts) + b" ", dtype=np.uint8)
    ends = np.cumsum(np.fromiter((len(t) if t.isascii() else len(t.encode("utf-8", "surrogatepass")) for t in texts), np.int64, len(texts)) + 1)
    starts, words = _word_hashes(data)
    bounds = np.append(0, np.searchsorted(starts, ends))
    counts = np.diff(bounds)
    # Windows that run past their own text are left out; short texts keep a window of their own words.
    rolled = words.copy()
    for i in range(1, size):
        rolled[:-i] = mix(rolled[:-i]) + words[i:]
    owner = np.repeat(np.arange(len(texts)), counts)
    kept = np.arange(len(words)) + size <= bounds[1:][owner]
    for text in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        rolled[bounds[text]], kept[bounds[text]] = _whole_text(words[bounds[text] : bounds[text + 1]]), True
    hashes, owner = mix(rolled[kept]), owner[kept]
    new = ~pd.Series(hashes ^ mix(owner.astype(np.uint64))).duplicated().to_numpy()
    return hashes[new], offsets_of(np.bincount(owner[new], minlength=len(texts)))


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers per set; the sets are runs of ``hashes``. Empty sets have zeros."""
    n = len(offsets) - 1
    least = np.full(n * REGISTERS, EMPTY)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    np.minimum.at(least, owner * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes // np.uint64(REGISTERS))
    least = least.reshape(n, REGISTERS)
    filled = least != EMPTY
    # The 56 remaining bits as a fraction: its exponent is the number of leading zeros.
    fraction, exponent = np.frexp(np.where(filled, least, 0).astype(np.float64) + 0.5)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    registers = ((57 - exponent).clip(0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa
    open_rows = np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1))
    given, is_given = registers[open_rows], filled[open_rows]
    out, done = given.copy(), is_given.copy()
    for donors in DONORS:
        take = ~done & is_given[:, donors]
        out[take] = given[:, donors][take]
        done |= take
    for row in np.flatnonzero(~done.all(axis=1)):  # very small sets: the nearest filled bucket after the open one
        at = np.flatnonzero(is_given[row])
        left = np.flatnonzero(~done[row])
        out[row, left] = given[row, at[np.searchsorted(at, left) % len(at)]]
    registers[open_rows] = out
    registers[~filled.any(axis=1)] = 0
    return registers


def estimate(equal: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that a number of equal registers stands for, without chance agreement."""
    return (equal / REGISTERS - CHANCE) / (1 - CHANCE)
