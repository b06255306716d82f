"""Whole texts through a tokenizer file, with each distinct pre-token encoded once.

The file's own library encodes the pre-tokens; a worker keeps their ids, so
the library sees each distinct pre-token about once instead of every time it
occurs. The result is what the library gives for the whole text. Special
strings inside a text become their special id, as is the library's default.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np

from beatline.llm.pretokens import WordCache, encode_in_parts, ids_of_texts, split_texts

#: The printable sign by which byte-level vocabularies write each byte.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SIGN_OF_BYTE = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class FileTokenizer:
    """``spaced`` is for byte-level files that keep white space; else words are lower-cased and white space goes."""

    def __init__(self, content: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.spaced = spaced
        self.tokenizer = Tokenizer.from_str(content)
        self.special_ids = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True))) + ")")
        self.cache = WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of pre-tokens. For byte-level files the model takes them directly, each byte written as its sign."""
        if self.spaced:
            special, signs, tokenize = self.special_ids, SIGN_OF_BYTE, self.tokenizer.model.tokenize
            runs = [[special[w]] if w in special else [t.id for t in tokenize(w.encode().decode("latin-1").translate(signs))] for w in words]
        else:
            runs = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(runs), np.uint32).tobytes()
        ends = list(itertools.accumulate(map(len, runs), initial=0))
        return [ids[4 * a : 4 * b] for a, b in itertools.pairwise(ends)]

    def pieces(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The texts cut at special strings: all pieces, which of them are special, and each text's number of pieces."""
        parts = [self.special.split(text) if any(s in text for s in self.special_ids) else [text] for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        special = np.fromiter((i % 2 == 1 for part in parts for i in range(len(part))), bool, int(counts.sum()))
        return [piece for part in parts for piece in part], special, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and each text's number of ids."""
        return encode_in_parts(self._encode, texts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, special, counts = self.pieces(texts)
        split = split_texts(pieces, self.spaced, special)
        ids, lengths = ids_of_texts(split, *self.cache.ids(split))
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts) if len(texts) else lengths


@functools.lru_cache(maxsize=4)
def byte_level_tokenizer(content: str, cached_words: int) -> FileTokenizer:
    """The tokenizer of a byte-level BPE file; a worker reads it once."""
    tokenizer = FileTokenizer(content, spaced=True)
    tokenizer.cache.size = cached_words
    return tokenizer


def read_tokenizer_file(path: str) -> str:
    with open(path, encoding="utf-8") as content:
        return content.read()
