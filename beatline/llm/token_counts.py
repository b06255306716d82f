"""Counting tokens of whole texts without keeping the tokens.

Every pre-token is looked up in two tiers on the map side. A compact table of
frequent pre-tokens (those that the vocabulary holds whole) and their lengths
in tokens is broadcast; its size is bounded by the vocabulary. A miss is
encoded by the tokenizer library and kept in the worker's bounded cache. No
pre-token is ever shuffled.

The table holds 64-bit hashes instead of words: two words share one with a
chance of about one in 10^19.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.llm.arrays import ENCODING_CHARS, offsets_of, span_hashes, text_groups, text_parts, texts_of
from beatline.llm.pretokens import PRETOKEN_END, Pretokens, code_points, split_texts
from beatline.llm.tokenizer_file import SIGN_OF_BYTE, FileTokenizer

WORD_END = "</w>"


def frequent_lengths(content: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words that the vocabulary of a tokenizer file holds whole, and their lengths in tokens."""
    byte_of, words = {sign: byte for byte, sign in SIGN_OF_BYTE.items()}, []
    for token in json.loads(content)["model"]["vocab"]:
        if token.endswith(WORD_END) and token != WORD_END:
            try:
                words.append(bytes(byte_of[c] for c in token.removesuffix(WORD_END)).decode())
            except UnicodeDecodeError:
                pass  # part of a character
    tokenizer = FileTokenizer(content, spaced=False)
    lengths = [len(e.ids) for e in tokenizer.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    ends = offsets_of(np.fromiter(map(len, words), np.int64, len(words)))
    hashes = span_hashes(code_points("".join(words)), ends[:-1], ends[1:])
    order = np.argsort(hashes)
    return hashes[order], np.array(lengths, dtype=np.uint8)[order]


class TokenCounter:
    """Counts with one tokenizer file; a worker builds it once."""

    def __init__(self, content: str, hashes: np.ndarray, lengths: np.ndarray, cache_size: int = 1_000_000):
        self.tokenizer = FileTokenizer(content, spaced=False)
        self.hashes, self.lengths, self.cache_size = hashes, lengths, cache_size
        self.known: dict[int, int] = {}

    def _missed(self, split: Pretokens, places: np.ndarray) -> list[int]:
        """Lengths of the pre-tokens that the table lacks, by their hashes."""
        known, keys = self.known, split.hashes[places].tolist()
        lengths = list(map(known.get, keys))
        if new := [i for i, length in enumerate(lengths) if length is None]:
            if len(known) + len(new) > self.cache_size:
                known.clear()
            encoded = self.tokenizer.tokenizer.encode_batch_fast(split.words(places[new]), add_special_tokens=False)
            for i, tokens in zip(new, encoded):
                lengths[i] = known[keys[i]] = len(tokens)
        return lengths

    def count(self, texts: list[str], size: int = ENCODING_CHARS) -> np.ndarray:
        """Each text's number of tokens; a text of more than ``size`` characters is counted part by part."""
        if max(map(len, texts), default=0) <= size:
            return self._count(texts)
        return np.array([sum(int(self._count([part])[0]) for part in text_parts(text, PRETOKEN_END, size)) for text in texts])

    def _count(self, texts: list[str]) -> np.ndarray:
        pieces, special, counts = self.tokenizer.pieces(texts)
        pieces = [p if p.isascii() else unicodedata.normalize("NFC", p).replace("Σ", "σ") for p in pieces]
        split = split_texts([p if s else p.lower() for p, s in zip(pieces, special.tolist())], False, special)
        at = np.minimum(np.searchsorted(self.hashes, split.hashes), len(self.hashes) - 1)
        lengths = self.lengths[at].astype(np.int64)
        missed = np.flatnonzero(self.hashes[at] != split.hashes)
        lengths[missed] = self._missed(split, missed)
        ends = offsets_of(lengths[split.codes])[split.offsets]
        return np.diff(ends[offsets_of(counts)])


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(text: Column, content: str) -> Column:
    """The number of tokens (long) of a text column by a tokenizer file of lower-cased words; a null text has none."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast((content, *frequent_lengths(content)))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(*shared.value)
        counter = _COUNTERS[key]
        for batch in batches:
            counts = [counter.count(group) for group in text_groups(texts_of(batch), ENCODING_CHARS)]
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count(text)
