"""Splitting texts into pre-tokens, the units that byte-pair merges never cross.

Two splitting rules are known. Both find contractions, letters, numbers and
other signs by the class of each code point, so a whole group of texts is
split with array operations:

``spaced``   's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
``bare``     's|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+   (white space is dropped)
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from beatline.llm.arrays import ENCODING_CHARS, distinct, gather_runs, offsets_of, span_hashes, text_parts

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters after an apostrophe that form a pre-token with it.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Where a pre-token ends by either rule, even after normalization: before white space, or between an ideograph or kana and a stop.
PRETOKEN_END = re.compile(r"(?<=\S)[ \t-\r]|(?<=[\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5])[、。，！？]")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@dataclass
class Pretokens:
    """The pre-tokens of a group of texts.

    Distinct ones have a place each, with their ``hashes``; ``codes`` gives each
    pre-token in turn by its place; text i has those from ``offsets[i]`` to ``offsets[i + 1]``.
    Different words share a 64-bit hash with a chance of about one in 10^19 per pair.
    """

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def words(self, places: np.ndarray | slice = slice(None)) -> list[str]:
        """The distinct pre-tokens at these places."""
        return [self.joined[a:b] for a, b in zip(self.starts[places].tolist(), self.ends[places].tolist())]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _contractions(points: np.ndarray, classes: np.ndarray, first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the lone apostrophes ``at``, those that begin a contraction, and where each contraction ends."""
    n = len(points)
    begins, ends = [], []
    for letters in CONTRACTIONS:
        fits = at[at + len(letters) < n]
        for i, letter in enumerate(letters, 1):
            fits = fits[(points[fits + i] == ord(letter)) & ~first[fits + i]]
        begins.append(fits)
        ends.append(fits + len(letters) + 1)
    return np.concatenate(begins), np.concatenate(ends)


def split_texts(texts: list[str], spaced: bool = True, whole: np.ndarray | None = None) -> Pretokens:
    """Split each text by the rule ``spaced`` or ``bare``; texts flagged in ``whole`` stay one pre-token."""
    joined = "".join(texts)
    points = code_points(joined)
    n = len(points)
    bounds = offsets_of(np.fromiter(map(len, texts), np.int64, len(texts)))
    if not n:
        none = np.zeros(0, np.int64)
        return Pretokens("", none, none, none.astype(np.uint64), none, np.zeros(len(texts) + 1, np.int64))
    first = np.zeros(n + 1, dtype=bool)
    first[bounds] = True
    classes = character_classes()[points]
    begins = first.copy()
    begins[1:n] |= classes[1:] != classes[:-1]
    runs = np.flatnonzero(begins)
    run_starts, run_ends = runs[:-1], runs[1:]
    if spaced:
        # White space before a sign gives up its last character: a blank joins the sign, others stand alone.
        before = (classes[run_starts] == SPACE) & ~first[run_ends]
        last = run_ends[before] - 1
        begins[last] = True
        begins[last[points[last] == 0x20] + 1] = False
    else:
        begins[:n] |= classes == NUMBER
    alone = run_starts[(run_ends - run_starts == 1) & (points[run_starts] == ord("'"))]
    contracted, after = _contractions(points, classes, first, alone[begins[alone]])
    begins[contracted + 1] = False
    begins[after] = True
    if whole is not None and whole.any():
        begins[:n] &= ~np.repeat(whole, np.diff(bounds))
        begins[bounds] = True
    starts = np.flatnonzero(begins[:n])
    ends = np.append(starts[1:], n)
    if not spaced:
        kept = classes[starts] != SPACE
        starts, ends = starts[kept], ends[kept]
    hashes = span_hashes(points, starts, ends)
    codes, at = distinct(hashes)
    return Pretokens(joined, starts[at], ends[at], hashes[at], codes, np.searchsorted(starts, bounds))


class WordCache:
    """Ids of distinct pre-tokens by their hashes, kept by a worker between batches and bounded in number.

    ``encode`` turns a list of pre-tokens that are not yet known into their ids,
    each as the bytes of unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = 700_000):
        self.encode, self.size = encode, size
        self.known: dict[int, bytes] = {}

    def ids(self, split: Pretokens, places: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the distinct pre-tokens at these places one after another, and the offsets of each one's ids."""
        known, keys = self.known, split.hashes[places].tolist()
        runs = list(map(known.get, keys))
        if new := [i for i, run in enumerate(runs) if run is None]:
            encoded = self.encode(split.words(np.arange(len(split.hashes))[places][new]))
            if len(known) + len(new) > self.size:
                known.clear()
            for i, run in zip(new, encoded):
                runs[i] = known[keys[i]] = run
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        return np.frombuffer(b"".join(runs), dtype=np.uint32), offsets_of(lengths)


def ids_of_texts(split: Pretokens, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids one after another, and each text's number of ids, from the ids of the distinct words."""
    ends = offsets_of(np.diff(offsets)[split.codes])[split.offsets]
    return gather_runs(ids, offsets, split.codes), np.diff(ends)


def encode_in_parts(encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], texts: list[str], size: int = ENCODING_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """What ``encode`` gives for the texts (all ids, and each text's number of ids), with long texts encoded part by part."""
    if max(map(len, texts), default=0) <= size:
        return encode(texts)
    runs = [np.concatenate([encode([part])[0] for part in text_parts(text, PRETOKEN_END, size)]) for text in texts]
    return np.concatenate(runs), np.fromiter(map(len, runs), np.int64, len(runs))
