"""Byte-level BPE: texts to token ids and back, for a vocabulary given as ranks.

Each pre-token is looked up in two tiers. A minimal perfect hash over the
vocabulary gives the id of a pre-token that is itself a token. Any other is
merged from its bytes: a heap holds the adjacent pairs by rank, and the bytes
are linked so that a merge touches only its neighbours.

A null text has no ids and an empty text neither. Decoding gives back the
bytes of the text; null or no ids give no bytes.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.llm.arrays import ENCODING_CHARS, gather_runs, mix, offsets_of, span_hashes, text_groups, texts_of
from beatline.llm.pretokens import Pretokens, WordCache, code_points, encode_in_parts, ids_of_texts, split_texts


def read_rank_file(path: str) -> bytes:
    """The content of a rank file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return lines.read()


#: Ids decoded at a time.
DECODED_IDS = 1_000_000


class MinimalPerfectHash:
    """A place from 0 to n - 1 for each of n distinct 64-bit keys, with no place left over.

    Each level is a bit array. Keys that hit a bit alone stay there; the others
    go on to the next level. A key's place is the number of bits set before its own.
    Values that are no keys get any place, or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed = 0
        while len(keys):
            size = 2 * len(keys) + 1
            at = self._slot(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append((alone, placed + np.cumsum(alone) - 1))
            placed += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], dtype=np.uint64))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            at = self._slot(keys[left], level, len(alone))
            hit = alone[at]
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``word``: always join the adjacent pair of lowest rank, the leftmost first."""
    n = len(word)
    parts = [word[i : i + 1] for i in range(n)]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(rank, i, 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, size = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j == n or len(parts[i]) + len(parts[j]) != size:
            continue  # one of the pair has been joined with another since
        parts[i] += parts[j]
        parts[j] = b""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(parts[i] + parts[k])) is not None:
                heapq.heappush(heap, (rank, i, size + len(parts[k])))
        if (h := before[i]) >= 0 and (rank := ranks.get(parts[h] + parts[i])) is not None:
            heapq.heappush(heap, (rank, h, len(parts[h]) + size))
    return [ranks[part] for part in parts if part]


class ByteBpe:
    """Encodes and decodes with one vocabulary; a worker builds it once."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        words, ids = [], []
        for token, rank in self.ranks.items():
            try:
                words.append(token.decode())
                ids.append(rank)
            except UnicodeDecodeError:
                pass  # part of a character, never a whole pre-token
        ends = offsets_of(np.fromiter(map(len, words), np.int64, len(words)))
        keys = span_hashes(code_points("".join(words)), ends[:-1], ends[1:])
        self.hash = MinimalPerfectHash(keys)
        places = self.hash.places(keys)
        self.words = np.empty(len(words), dtype=object)
        self.words[places] = words
        self.ids = np.empty(len(words), dtype=np.uint32)
        self.ids[places] = ids
        self.misses = WordCache(lambda new: [np.array(merge_bytes(w.encode(), self.ranks), np.uint32).tobytes() for w in new])
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_offsets = offsets_of(np.fromiter(map(len, tokens), np.int64, len(tokens)))

    def word_ids(self, split: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pre-tokens one after another, and the offsets of each one's ids."""
        places = self.hash.places(split.hashes)
        texts = np.empty(len(places), dtype=object)
        texts[:] = split.words()
        whole = (self.words[places] == texts) & (places >= 0)
        merged, offsets = self.misses.ids(split, np.flatnonzero(~whole))
        lengths = np.ones(len(places), dtype=np.int64)
        lengths[~whole] = np.diff(offsets)
        out_offsets = offsets_of(lengths)
        ids = np.empty(out_offsets[-1], dtype=np.uint32)
        is_whole = np.repeat(whole, lengths)
        ids[is_whole] = self.ids[places[whole]]
        ids[~is_whole] = merged
        return ids, out_offsets

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and each text's number of ids."""
        return encode_in_parts(self._encode, texts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = split_texts(texts)
        return ids_of_texts(split, *self.word_ids(split))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of runs of ids, one run after another, and the offsets of each run's bytes."""
        ends = offsets_of(np.diff(self.token_offsets)[ids])
        runs = [gather_runs(self.token_bytes, self.token_offsets, ids[i : i + DECODED_IDS]) for i in range(0, max(1, len(ids)), DECODED_IDS)]
        return np.concatenate(runs), ends[offsets]


@functools.lru_cache(maxsize=4)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _encoded(coder: ByteBpe, texts: pa.Array) -> pa.ListArray:
    parts = [coder.encode(group) for group in text_groups(texts_of(texts), ENCODING_CHARS)]
    ids = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint32)])
    ends = offsets_of(np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)]))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))


def encode_text(text: Column, rank_file: bytes) -> Column:
    """The token ids (array of int) of a text column; special strings are ordinary text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file)
        for batch in batches:
            yield _encoded(coder, batch)

    return encode(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file)
        for batch in batches:
            yield pa.concat_arrays([_decoded(coder, batch.slice(i, ROWS)) for i in range(0, max(1, len(batch)), ROWS)])

    return decode(ids)


#: Texts decoded at a time.
ROWS = 256


def _decoded(coder: ByteBpe, lists: pa.ListArray) -> pa.Array:
    ends = offsets_of(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    data, cuts = coder.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), ends)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])


def round_trip(text: Column, rank_file: bytes) -> Column:
    """A struct of a text column's ``ids`` and the ``decoded`` bytes they stand for, from one Python worker per task."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file)
        for batch in batches:
            ids = _encoded(coder, batch)
            decoded = [_decoded(coder, ids.slice(i, ROWS)) for i in range(0, max(1, len(ids)), ROWS)]
            yield pa.StructArray.from_arrays([ids, pa.concat_arrays(decoded)], ["ids", "decoded"])

    return both(text)


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
