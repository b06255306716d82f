"""Toxicity scores by a convolutional text classifier.

A word is a run of letters in lower case. Its pieces, the word itself and its
first letters, are hashed into a table of embeddings, so inflected forms of one
stem share most of what they stand for. Filters of several widths slide over
the words. Their answers are pooled twice: the maximum in each stretch of
words, then the maximum and the mean of these over the text. So both a single
word in a long text and many mild ones count.

The model is small and trained in numpy, on a bounded sample of labelled
texts. Another part of the sample calibrates it by language: each language, as
found in the text itself, gets its own threshold, which then lies at a score of 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.arrays import distinct, gather_runs, offsets_of, span_hashes, text_groups
from beatline.llm.languages import PROFILE_LENGTH, UNKNOWN, Profiles, learn_profiles, nearest
from beatline.llm.pretokens import LETTER, character_classes, code_points
from beatline.llm.tables import written

BUCKETS = 2**16
DIMENSIONS = 8
#: First letters of a word that are pieces of their own.
PREFIXES = (3, 4, 5, 6, 7)
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Words in a stretch that is pooled by itself.
STRETCH = 32
#: Longer texts are read in parts of this many characters, which bounds a worker's memory.
PART_CHARS = 500_000
#: For each step of each filter: the width it belongs to.
TAPS = [(i, step) for i, width in enumerate(WIDTHS) for step in range(width)]


@dataclass
class Words:
    """The words of some texts: ``codes`` gives each by its place among the distinct ones, whose ``pieces`` are buckets."""

    pieces: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def read_words(texts: list[str]) -> Words:
    lowered = [text.lower() for text in texts]
    points = code_points(" ".join(lowered) + " ")
    edges = np.diff((character_classes()[points] == LETTER).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.searchsorted(starts, offsets_of(np.fromiter(map(len, lowered), np.int64, len(texts)) + 1))
    codes, first = distinct(span_hashes(points, starts, ends))
    letters = gather_runs(points, np.stack([starts, ends], axis=1).ravel(), 2 * first)
    lengths = (ends - starts)[first]
    starts = offsets_of(lengths)[:-1]
    pieces = np.full((len(first), 1 + len(PREFIXES)), BUCKETS, dtype=np.int32)  # the last row of the table is empty
    pieces[:, 0] = span_hashes(letters, starts, starts + lengths) % np.uint64(BUCKETS)
    for i, size in enumerate(PREFIXES, 1):
        longer = lengths >= size
        pieces[longer, i] = (span_hashes(letters, starts[longer], starts[longer] + size) ^ np.uint64(size)) % np.uint64(BUCKETS)
    return Words(pieces, codes, offsets)


class Network:
    """Embeddings, filters and the weights of the pooled answers."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.embeddings = r.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        self.embeddings[-1] = 0
        self.filters = r.normal(0, 0.5, (DIMENSIONS, len(TAPS), FILTERS)).astype(np.float32)
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.weights = r.normal(0.3, 0.1, (2, len(WIDTHS), FILTERS)).astype(np.float32)
        self.constant = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.bias, self.weights, self.constant]

    def vectors(self, words: Words) -> np.ndarray:
        used = (words.pieces < BUCKETS).sum(axis=1, keepdims=True)
        return self.embeddings[words.pieces].sum(axis=1) / used

    def answers(self, words: Words, vectors: np.ndarray) -> np.ndarray:
        """Each filter's answer at each word: words, widths, filters. Beyond a text's end there is nothing to answer to."""
        taps = (vectors @ self.filters.reshape(DIMENSIONS, -1)).reshape(-1, len(TAPS), FILTERS)
        n = len(words.codes)
        out = np.tile(self.bias, (n, 1, 1))
        left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
        for tap, (width, step) in enumerate(TAPS):
            out[: n - step, width] += taps[words.codes[step:], tap] * (left[: n - step, None] > step)
        return out

    def sum(self, pooled: np.ndarray) -> np.ndarray:
        """What the network makes of each text's pooled answers: above 0 rather toxic."""
        return (pooled * self.weights).sum(axis=(1, 2, 3)) + self.constant


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def stretches(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of words starts, and the stretches' offsets by text."""
    counts = -(-np.diff(offsets) // STRETCH)
    bounds = offsets_of(counts)
    return np.arange(bounds[-1]) * STRETCH + np.repeat(offsets[:-1] - bounds[:-1] * STRETCH, counts), bounds


def pool(values: np.ndarray, bounds: np.ndarray, by: np.ufunc) -> np.ndarray:
    """``by`` (maximum or sum) over each run of answers that are not negative; a run of none gives zeros."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    some = np.diff(bounds) > 0
    if some.any():
        out[some] = by.reduceat(values, bounds[:-1][some])
    return out


def pooled_answers(network: Network, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the maximum and the sum of its stretches' answers, and the number of stretches."""
    words = read_words(texts)
    starts, bounds = stretches(words.offsets)
    answers = network.answers(words, network.vectors(words))
    highest = np.maximum(np.maximum.reduceat(answers, starts) if len(starts) else answers, 0)
    return pool(highest, bounds, np.maximum), pool(highest, bounds, np.add), np.diff(bounds)


def _both(highest: np.ndarray, total: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.stack([highest, total / np.maximum(counts, 1).astype(np.float32)[:, None, None]], axis=1)


def _gradients(network: Network, words: Words, labels: np.ndarray) -> list[np.ndarray]:
    """The slope of the log loss in each parameter, over one batch of texts."""
    starts, bounds = stretches(words.offsets)
    vectors = network.vectors(words)
    answers = network.answers(words, vectors)
    n = len(answers)
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    at = np.minimum(starts[:, None] + np.arange(STRETCH), words.offsets[1:][owner][:, None] - 1)
    best = at[np.arange(len(at))[:, None, None], answers[at].argmax(axis=1)]
    width, kernel = np.indices(best.shape[1:])
    highest = np.maximum(answers[best, width, kernel], 0)
    pooled = _both(pool(highest, bounds, np.maximum), pool(highest, bounds, np.add), np.diff(bounds))
    slope = _logistic(network.sum(pooled)) - labels
    slope /= len(labels)
    leads = (highest == pooled[owner, 0]).astype(np.float32)
    leads /= pool(leads, bounds, np.add)[owner]  # equal stretches share the maximum's slope
    into = slope[owner][:, None, None] * (network.weights[0] * leads + network.weights[1] / np.diff(bounds)[owner][:, None, None])
    into = np.where(highest > 0, into, 0).astype(np.float32)
    size = len(TAPS) * FILTERS
    by_word = np.zeros(len(vectors) * size)
    ends = words.offsets[1:][owner][:, None]
    for tap, (i, step) in enumerate(TAPS):
        place = best[:, i] + step
        inside = place < ends
        word = words.codes[np.minimum(place, n - 1)]
        by_word += np.bincount((word * size + tap * FILTERS + np.arange(FILTERS))[inside], into[:, i][inside], minlength=len(by_word))
    by_word = by_word.reshape(-1, size).astype(np.float32)
    touched = np.flatnonzero(by_word.any(axis=1))
    pieces = words.pieces[touched]
    to_vectors = by_word[touched] @ network.filters.reshape(DIMENSIONS, -1).T / (pieces < BUCKETS).sum(axis=1, keepdims=True)
    embeddings = np.stack([np.bincount(pieces.ravel(), np.repeat(column, pieces.shape[1]), minlength=BUCKETS + 1) for column in to_vectors.T], axis=1)
    embeddings[-1] = 0
    filters = (vectors[touched].T @ by_word[touched]).reshape(network.filters.shape)
    return [embeddings, filters, into.sum(axis=0), (slope[:, None, None, None] * pooled).sum(axis=0), slope.sum(keepdims=True)]


def train(texts: list[str], labels: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, decay: float = 1e-4, seed: int = 0) -> Network:
    """A network that tells label 1 from 0, by ``steps`` steps of Adam over shuffled batches."""
    network, r = Network(seed), np.random.default_rng(seed)
    network.constant[:] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5))
    order = r.permutation(len(texts))
    batches = [(read_words([texts[i] for i in part]), labels[part]) for part in np.array_split(order, max(1, len(texts) // batch)) if len(part)]
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1 if batches else 0):
        if step % len(batches) == 1 or len(batches) == 1:
            turn = r.permutation(len(batches))
        slopes = _gradients(network, *batches[turn[(step - 1) % len(batches)]])
        for p, g, m, s in zip(network.parameters(), slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)) + decay * p
    return network


@dataclass(frozen=True)
class Classifier:
    """A trained network, profiles to find a text's language, and what to add for each language (``UNKNOWN`` for others)."""

    network: Network
    profiles: Profiles
    shifts: dict[str, float]


def _parts(text: str) -> Iterator[str]:
    """The text in parts of at most ``PART_CHARS`` characters, cut at a blank where there is one."""
    start = 0
    while len(text) - start > PART_CHARS:
        blank = text.rfind(" ", start + 1, start + PART_CHARS)
        end = blank if blank > 0 else start + PART_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def judge_texts(network: Network, profiles: Profiles, texts: list[str]) -> tuple[np.ndarray, list[str]]:
    """What the network makes of each text, before any shift, and each text's language."""
    parts = [list(_parts(text)) for text in texts]
    results, languages = [], []
    for group in text_groups([part for own in parts for part in own]):
        results.append(pooled_answers(network, group))
        languages += nearest(group, profiles, PROFILE_LENGTH)[0] if profiles.languages else [UNKNOWN] * len(group)
    if not results:
        return np.zeros(0), []
    highest, total, counts = map(np.concatenate, zip(*results))
    bounds = offsets_of(np.fromiter(map(len, parts), np.int64, len(parts)))
    sums = network.sum(_both(pool(highest, bounds, np.maximum), pool(total, bounds, np.add), pool(counts, bounds, np.add)))
    runs = (languages[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
    return sums, [run[0] if len(run) == 1 else max(sorted(set(run)), key=run.count) for run in runs]


def _shift(sums: np.ndarray, labels: np.ndarray, usual: float, doubt: float = 1.0) -> float:
    """The number to add to ``sums`` that fits the labels best; few texts move it little from ``usual``."""
    shift = usual
    for _ in range(20):
        p = _logistic(sums + shift)
        shift -= ((p - labels).sum() + doubt * (shift - usual)) / ((p * (1 - p)).sum() + doubt)
    return float(shift)


def learn(documents: DataFrame, labels: DataFrame, most_rows: int = 4000, longest: int = 20_000) -> Classifier:
    """A classifier from labelled documents.

    ``documents`` has doc_id, text and lang; ``labels`` has doc_id and toxic (0 or 1). The sample
    is bounded: about ``most_rows`` labels, chosen by a hash of doc_id, whose texts have up to ``longest``
    characters. A fifth of it only calibrates. Rows with a null in doc_id, text or toxic teach
    nothing, repeated ones count once. Without any labels every text scores the same, below 0.5.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = most_rows / max(1, known.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(10**6))
    chosen = known.where(place < share * 10**6).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = documents.where((F.length("text") <= longest) & (F.octet_length("text") > 0)).select("doc_id", "text", "lang")
    # About ``most_rows`` pairs of numbers are sent to where the texts are.
    sample = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "lang", "toxic")).alias("row"))
    sample = written(sample.select("doc_id", "row.*"), "labelled-sample")
    profiles = learn_profiles(sample.select("text", "lang"))
    rows = sample.orderBy("doc_id").toPandas()
    texts, toxic = rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.float64)
    calibrates = np.arange(len(rows)) % 5 == 4
    network = train([t for t, c in zip(texts, calibrates) if not c], toxic[~calibrates])
    sums, languages = judge_texts(network, profiles, [t for t, c in zip(texts, calibrates) if c])
    usual = _shift(sums, toxic[calibrates], 0.0)
    own = {lang: np.array(languages) == lang for lang in profiles.languages}
    return Classifier(network, profiles, {UNKNOWN: usual} | {lang: _shift(sums[at], toxic[calibrates][at], usual) for lang, at in own.items()})


def score(text: Column, classifier: Classifier) -> Column:
    """How likely each text of a column is toxic, from 0 to 1; 0.5 is the threshold of its language.

    A null text counts as an empty one, which scores what a text without any toxic word does. Very long
    texts are read in parts of ``PART_CHARS`` characters: no filter reaches over their ends.
    """

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sums, languages = judge_texts(classifier.network, classifier.profiles, [x or "" for x in batch.to_pylist()])
            shifts = np.array([classifier.shifts.get(lang, classifier.shifts[UNKNOWN]) for lang in languages])
            yield pa.array(_logistic(sums + shifts).astype(np.float64))

    return scores(text)
