"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams of a language's words by rank. A
text's own most frequent n-grams are compared with each profile: the distance
is the sum of how far each n-gram is out of place, and an n-gram missing from
the profile counts as one profile length. The nearest language wins; ties go
to the name that sorts first.

N-grams have one to three characters. They are taken from lower-cased words of
letters with a blank on either side; all other signs separate words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.arrays import GROUP_CHARS, WORD_GAP, text_groups, text_parts, texts_of
from beatline.llm.pretokens import LETTER, character_classes, code_points

PROFILE_LENGTH = 300
UNKNOWN = "und"
#: A task hands on its n-gram counts when it holds this many.
MOST_HELD = 1_000_000


def ngrams(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For n from 1 to 3: the n-grams of all texts as numbers, and where each text's n-grams start and end."""
    points = code_points("".join(" " + text.lower() for text in texts) + " ")
    lengths = np.fromiter((len(text.lower()) + 1 for text in texts), np.int64, len(texts))
    first = np.zeros(len(points), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    letter = character_classes()[points] == LETTER
    kept = letter | first
    kept[1:] |= letter[:-1]
    signs = np.where(letter, points, 0x20)[kept].astype(np.int64)
    letter, starts = letter[kept], np.append(np.flatnonzero(first[kept]), len(signs))
    pairs = (signs[:-1] << 21) | signs[1:]
    triples = (pairs[:-1] << 21) | signs[2:]
    grams, bounds = [], []
    for values, wanted in ((signs, letter), (pairs, letter[:-1] | letter[1:]), (triples, letter[1:-1] & (letter[:-2] | letter[2:]))):
        at = np.flatnonzero(wanted)
        grams.append(values[at])
        bounds.append(np.searchsorted(at, starts))
    return grams, bounds


def _counted(texts: list[str]) -> pd.Series:
    """How often each n-gram occurs in all the texts together."""
    codes, values = pd.factorize(np.concatenate(ngrams(texts)[0]))
    return pd.Series(np.bincount(codes, minlength=len(values)), index=values)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: lang, gram, count.

    ``labelled`` has the columns text and lang; rows with a null in either teach nothing.
    Each task sums what it reads, so a language with most of the rows needs no more rows to shuffle.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pd.Series] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, total in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total), pa.string()), pa.array(total.index.to_numpy()), pa.array(total.to_numpy())], ["lang", "gram", "count"])

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = texts_of(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                for group in text_groups(part for text in texts for part in text_parts(text, WORD_GAP)):
                    more = _counted(group)
                    held[lang] = more.add(held[lang], fill_value=0).astype(np.int64) if lang in held else more
            if sum(map(len, held.values())) > MOST_HELD:
                yield from out()
                held.clear()
        yield from out()

    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    return known.mapInArrow(counts, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Profiles:
    """The profiles of all languages: a row per n-gram, a column per language, the rank or the profile length."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """The ``length`` most frequent n-grams of each language; equal counts go by the n-gram's number."""
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = count_ngrams(labelled).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    rows = top.select("lang", "gram", "rank").toPandas()
    languages, grams = sorted(rows["lang"].unique()), np.unique(rows["gram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(grams), len(languages)), length, dtype=np.int64)
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["lang"])] = rows["rank"] - 1
    return Profiles(languages, grams, ranks)


def _ranks(grams: np.ndarray, profiles: Profiles, length: int) -> np.ndarray:
    """The rank of each n-gram in each profile, or the profile length."""
    ranks = np.full((len(grams), len(profiles.languages)), length, dtype=np.int64)
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    same = profiles.grams[at] == grams
    ranks[same] = profiles.ranks[at[same]]
    return ranks


def _nearest_profile(ranks: np.ndarray, profiles: Profiles, length: int) -> tuple[str, float]:
    """The language whose profile is nearest to a text's n-grams, given in their order by their ranks."""
    if not len(ranks):
        return UNKNOWN, 0.0
    distances = np.abs(ranks - np.arange(len(ranks))[:, None]).sum(axis=0)
    best = int(np.argmin(distances))
    return profiles.languages[best], 1 - float(distances[best]) / (len(ranks) * length)


def most_frequent(text: str, length: int, size: int = GROUP_CHARS) -> np.ndarray:
    """The most frequent n-grams of one text by rank, counted in parts of about ``size`` characters."""
    total = pd.Series(dtype=np.int64)
    for part in text_parts(text, WORD_GAP, size):
        total = _counted([part]).add(total, fill_value=0)
    total = total.sort_index()
    return total.index.to_numpy(dtype=np.int64)[np.argsort(-total.to_numpy(), kind="stable")[:length]]


def nearest(texts: list[str], profiles: Profiles, length: int) -> tuple[list[str], list[float]]:
    """Each text's nearest language and how near it is: 1 in the same order, 0 with no n-gram in common."""
    if len(texts) == 1 and len(texts[0]) > GROUP_CHARS:
        top = most_frequent(texts[0], length)
        found, score = _nearest_profile(_ranks(top, profiles, length), profiles, length)
        return [found], [score]
    grams, bounds = ngrams(texts)
    sizes = np.cumsum([0, *map(len, grams)])
    codes, values = pd.factorize(np.concatenate(grams))
    order = np.argsort(values)
    codes, values = np.argsort(order)[codes], values[order]
    ranks = _ranks(values, profiles, length)
    found, scores = [], []
    for i in range(len(texts)):
        own = np.bincount(np.concatenate([codes[s + b[i] : s + b[i + 1]] for s, b in zip(sizes, bounds)]))
        used = np.flatnonzero(own)
        top = used[np.argsort(-own[used], kind="stable")[:length]]
        lang, score = _nearest_profile(ranks[top], profiles, length)
        found.append(lang)
        scores.append(score)
    return found, scores


def identify(text: Column, profiles: Profiles, length: int = PROFILE_LENGTH) -> Column:
    """A struct of lang and score for a text column; null texts and texts without a letter give ``und`` and 0."""

    @F.arrow_udf("lang string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = [], []
            for group in text_groups(texts_of(batch)):
                found = nearest(group, profiles, length) if profiles.languages else ([UNKNOWN] * len(group), [0.0] * len(group))
                langs += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return language(text)
