"""Collocations: phrases whose parts occur together far more often than apart.

Texts are read three times. The first time counts the words of each language.
The second counts pairs of frequent words, the third longer phrases in which
every pair of neighbours is frequent, as no phrase is more frequent than a part
of it. Which words and pairs are frequent is known from a bitmap of fixed size:
a word taken for a frequent one costs a counter, not the right result.

Each task counts phrases, as packed word ids, in counting quotient filters. The
filters of one range of keys are merged into the exact counts. The number of ranges
follows the number of words, so a merge stays small at any size, and one
language with most of the texts is spread over all ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm import quotient_filters as filters
from beatline.llm.arrays import distinct, gather_runs, mix, offsets_of, span_hashes, text_groups, text_parts
from beatline.llm.tables import written

#: A phrase never reaches over one of these signs.
BREAKS = re.compile(r"[.,;:!?\x0A-\x0D]")
#: Size of the bitmap of frequent words or pairs: 16 MB.
BITMAP_BITS = 27
#: A task hands on its filters when they hold this many phrases.
HELD_PHRASES = 2_000_000
#: Occurrences that fall into one range of keys, on average at most.
RANGE_WORDS = 2**21

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x9]] = _BLANK
_KINDS[[*b".,;:!?", *range(0xA, 0xE)]] = _BREAK


class Words:
    """The words of some texts: where each lies in ``data``, the number of its piece, and its id, which tells languages apart."""

    def __init__(self, texts: list[str], langs: list[str], seed: int):
        encoded = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
        self.data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        kinds = _KINDS[self.data]
        edges = np.diff((kinds == 0).astype(np.int8), prepend=0)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.pieces = np.searchsorted(np.flatnonzero(kinds == _BREAK), self.starts)
        bounds = np.searchsorted(self.starts, offsets_of(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1))
        self.texts = np.repeat(np.arange(len(texts)), np.diff(bounds))
        names = {lang: hashlib.blake2b(f"{seed} {lang}".encode(), digest_size=8).digest() for lang in set(langs)}
        salts = np.frombuffer(b"".join(names[lang] for lang in langs), dtype=np.uint64)
        self.ids = mix(span_hashes(self.data, self.starts, self.ends) ^ salts[self.texts])


def _groups(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[Words, list[str]]]:
    """The words of a batch's texts, group by group, and the language of each text."""
    parts = [(part, lang) for text, lang in zip(*(c.to_pylist() for c in batch.columns)) for part in text_parts(text, BREAKS)]
    at = 0
    for group in text_groups([part for part, _ in parts]):
        langs = [lang for _, lang in parts[at : at + len(group)]]
        at += len(group)
        yield Words(group, langs, seed), langs


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """id, lang, word and how often it occurs (f); ``texts`` has text and lang, without nulls."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _groups(batch, seed):
                codes, first = distinct(words.ids)
                spans = np.stack([words.starts, words.ends], axis=1).ravel()
                letters = gather_runs(words.data, spans, 2 * first)
                ends = offsets_of((words.ends - words.starts)[first]).astype(np.int32)
                word = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(letters))
                lang = pa.array(langs, pa.string()).take(pa.array(words.texts[first]))
                ids, f = words.ids[first].view(np.int64), np.bincount(codes, minlength=len(first))
                yield pa.record_batch([pa.array(ids), lang, word, pa.array(f)], ["id", "lang", "word", "f"])

    parts = texts.select("text", "lang").mapInArrow(counted, "id bigint, lang string, word string, f bigint")
    return parts.groupBy("id", "lang", "word").agg(F.sum("f").alias("f"))


def bitmap(spread: DataFrame) -> np.ndarray:
    """A bit for each of the first ``BITMAP_BITS`` bits of a number, set where a row of the one column has it."""
    place = F.shiftrightunsigned(spread[spread.columns[0]], 64 - BITMAP_BITS)
    blocks = spread.groupBy(F.bitmap_bucket_number(place + 1).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    out = np.zeros(2**BITMAP_BITS // 8, dtype=np.uint8)
    for block, bits in blocks.collect():  # as many bytes as the bitmap has
        start = (block - 1) * len(bits)
        out[start : start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return out


def _is_set(bits: np.ndarray, spread: np.ndarray) -> np.ndarray:
    place = spread >> np.uint64(64 - BITMAP_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _windows(ids: np.ndarray, linked: np.ndarray, size: int) -> np.ndarray:
    """The phrases of ``size`` words in which each word is linked with the next one."""
    whole = linked[: len(linked) - size + 2].copy()
    for i in range(1, size - 1):
        whole &= linked[i : i + len(whole)]
    return ids[np.flatnonzero(whole)[:, None] + np.arange(size)]


def count_phrases(texts: DataFrame, seed: int, sizes: range, frequent: np.ndarray, least: int, range_bits: int) -> DataFrame:
    """ids, spread and f of the phrases of these ``sizes`` that occur ``least`` times.

    ``frequent`` is a bitmap of words if pairs are counted, else one of pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def linked(words: Words) -> np.ndarray:
        same = words.pieces[1:] == words.pieces[:-1]
        if sizes[0] == 2:
            known = _is_set(shared.value, words.ids)
            return same & known[1:] & known[:-1]
        at = np.flatnonzero(same)
        same[at] = _is_set(shared.value, filters.permute(words.ids[at[:, None] + np.arange(2)])[:, 0])
        return same

    def packed(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        rows = []
        for size, parts in held.items():
            keys, counts = filters.count(*map(np.concatenate, zip(*parts)))
            cuts = np.append(np.flatnonzero(np.diff(filters.ranges_of(keys, range_bits), prepend=-1)), len(keys))
            for a, b in zip(cuts[:-1], cuts[1:]):
                number = int(filters.ranges_of(keys[a : a + 1], range_bits)[0])
                rows.append((size, number, filters.pack(keys[a:b], counts[a:b], range_bits)))
        held.clear()
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["size", "number", "filter"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = {}, 0
        for batch in batches:
            for words, _ in _groups(batch, seed):
                links = linked(words)
                for size in sizes:
                    phrases = _windows(words.ids, links, size) if len(links) > size - 2 else words.ids[:0, None]
                    if len(phrases):
                        held.setdefault(size, []).append(filters.count(filters.permute(phrases)))
                        n += len(held[size][-1][1])
                if n > HELD_PHRASES:
                    yield from packed(held)
                    n = 0
        yield from packed(held)

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        size, number = (k.as_py() for k in key)
        keys, counts = filters.merge(table["filter"].to_pylist(), number, range_bits)
        keys, counts = keys[counts >= least], counts[counts >= least]
        ids = filters.restore(keys).view(np.int64).ravel()
        ids = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * size), pa.array(ids))
        return pa.table([ids, pa.array(keys[:, 0].view(np.int64)), pa.array(counts)], ["ids", "spread", "f"])

    parts = texts.select("text", "lang").mapInArrow(counted, "size bigint, number bigint, filter binary")
    return parts.groupBy("size", "number").applyInArrow(merged, "ids array<bigint>, spread bigint, f bigint")


def _without_parts(phrases: DataFrame, share: int) -> DataFrame:
    """The phrases that no longer one holds which is ``share`` per cent as frequent.

    A phrase between the two is at least as frequent as the longer one, so it is enough to compare phrases with those of one more word.
    """
    ends = F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))
    longer = phrases.where(F.size("ids") > 2).select(F.explode(ends).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer"))
    return phrases.join(longer, "ids", "left").where(F.coalesce(100 * F.col("longer") < share * F.col("f"), F.lit(True))).drop("longer")


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, share: int = 100) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts occur together than chance would have it.

    ``docs`` has text and lang; other columns are ignored. A-Z count as lower case. Words are separated by
    blanks and tabs, and phrases end at ``BREAKS``. A null text has no words, a null lang counts as ``und``.
    Repeated rows count each time, and overlapping occurrences too.

    A phrase of 2 to ``longest`` words needs ``least`` occurrences (a). Cut in two, its parts occur l and r times,
    among n words of the language: the score is 1000 * a * n / (l * r), rounded down, for the cut that makes it
    lowest (the first of equals). Phrases within a longer one that occurs ``share`` per cent as often
    are left out. Equal scores come by a, the higher first, then by phrase.
    """
    texts = docs.where("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    for seed in numbers():
        words = written(count_words(texts, seed), "word-counts")
        clashes = words.groupBy("id").agg(F.count("*").alias("words"), F.max("f").alias("f")).where((F.col("words") > 1) & (F.col("f") >= least))
        if clashes.isEmpty():  # ids are hashes; should a frequent word share its id, others are tried
            break
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= least)
    range_bits = max(0, (words.agg(F.sum("f")).first()[0] or 0) // RANGE_WORDS).bit_length()
    phrases = written(count_phrases(texts, seed, range(2, 3), bitmap(frequent.select("id")), least, range_bits), "word-pairs")
    if longest > 2:
        pairs = bitmap(phrases.select("spread"))
        phrases = phrases.unionByName(written(count_phrases(texts, seed, range(3, longest + 1), pairs, least, range_bits), "long-phrases"))

    counts = phrases.select("ids", "f").unionByName(frequent.select(F.array("id").alias("ids"), "f"))
    kept = _without_parts(phrases.select("ids", "f"), share).withColumn("id", F.col("ids")[0])
    kept = kept.join(frequent.select("id", "lang"), "id").join(totals, "lang").drop("id")
    cuts = kept.select("*", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids))").alias("rest"))
    cuts = cuts.join(counts.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("ids").alias("rest"), F.col("f").alias("r")), "rest")
    score = F.expr("(1000 * cast(f as decimal(38)) * n) div (cast(l as decimal(38)) * r)").alias("score")
    scored = cuts.groupBy("lang", "ids", F.col("f").alias("a"), "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")).select("*", "cut.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    spelled = leading.select("*", F.posexplode("ids").alias("place", "id")).join(frequent.select("id", "word"), "id")
    spelled = spelled.groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    ranked = spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
