"""Quality rules for documents: fixed limits, then robust outliers among texts of the same kind.

Every text is described by counts (see ``STATISTICS``). Fixed limits reject
texts that are too short or repeat themselves. The others are compared with
texts of the same language and source: rates taken from the counts form a
vector, and the minimum covariance determinant gives a mean and covariance
that outliers do not disturb. A text too far from the mean, by Mahalanobis
distance, is rejected.

The determinant is sought by concentration steps over all rows: each takes the
mean and covariance of the half nearest to the last estimate. Rows of one language
and source are spread over several keys where they meet their estimate.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.arrays import GROUP_CHARS, WORD_GAP, mix, offsets_of, span_hashes, text_groups, text_parts, texts_of
from beatline.llm.tables import written
from beatline.llm.pretokens import LETTER, NUMBER, character_classes, code_points

#: What is counted in each text. A word is a run of characters other than ASCII white space.
STATISTICS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five that occur twice or more",
    "n_letters": "letters",
    "n_capitals": "capital letters",
    "n_digits": "numbers",
    "n_marks": "characters in words that are neither letters nor numbers",
}
SYMBOLS = "#*$%&|<>"
BLANKS = [0x20, *range(0x9, 0xE)]
WINDOW = 5


def _lookup(signs: str) -> np.ndarray:
    table = np.zeros(0x110000, dtype=bool)
    table[[ord(c) for c in signs]] = True
    return table


ASCII_BLANKS = "".join(map(chr, BLANKS))
IS_BLANK, IS_SYMBOL = _lookup(ASCII_BLANKS), _lookup(SYMBOLS)


@functools.cache
def capital_letters() -> np.ndarray:
    """Which code points are capital letters."""
    return np.fromiter((chr(i).isupper() for i in range(0x110000)), bool, 0x110000)


def _repeated(hashes: np.ndarray, owner: np.ndarray, keep: str | bool) -> np.ndarray:
    """Which values occur before (``keep`` first) or anywhere else (``keep`` false) in the same text."""
    return pd.Series(hashes ^ mix(owner.astype(np.uint64))).duplicated(keep=keep).to_numpy()


def _word_spans(blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(blank.astype(np.int8), prepend=1, append=1)
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def _in_repeated_windows(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW`` words that their text has twice or more."""
    windows = words[: max(0, len(words) - WINDOW + 1)].copy()
    for i in range(1, WINDOW):
        windows = mix(windows) + words[i : i + len(windows)]
    inside = owner[: len(windows)] == owner[WINDOW - 1 :][: len(windows)]
    again = np.zeros(len(words), dtype=bool)
    again[: len(windows)][inside] = _repeated(windows[inside], owner[: len(windows)][inside], False)
    covered = again.copy()
    for i in range(1, WINDOW):
        covered[i:] |= again[:-i]
    return covered


def long_text_statistics(text: str, size: int = GROUP_CHARS) -> dict[str, np.ndarray]:
    """The counts of one text, taken in parts of about ``size`` characters; a hash of each word and line is kept."""
    totals, words = dict.fromkeys(STATISTICS, 0), []
    for part in text_parts(text, WORD_GAP, size):
        for name, count in text_statistics([part]).items():
            totals[name] += int(count[0])
        points = code_points(part)
        words.append(span_hashes(points, *_word_spans(IS_BLANK[points])))
    hashes = np.concatenate(words)
    lines = (found[0] for found in re.finditer(r"[^\n]+", text))
    lines = np.fromiter((hash(line) for line in lines if line.strip(ASCII_BLANKS)), np.int64)
    totals |= {"n_lines": len(lines), "n_dup_lines": len(lines) - len(np.unique(lines))}
    totals["n_repeat_words"] = int(_in_repeated_windows(hashes, np.zeros(len(hashes), np.uint8)).sum())
    return {name: np.array([count]) for name, count in totals.items()}


def text_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """The counts of each text, by name (see ``STATISTICS``)."""
    n = len(texts)
    joined = "\n".join(texts) + "\n"
    points = code_points(joined)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, n) + 1)
    starts = np.append(0, ends[:-1])
    blank = IS_BLANK[points]
    classes = character_classes()[points]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = offsets_of(flags)
        return sums[ends] - sums[starts]

    def per_text(owner: np.ndarray, flags: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner if flags is None else owner[flags], minlength=n)

    word_starts, word_ends = _word_spans(blank)
    words = span_hashes(points, word_starts, word_ends)
    word_owner = np.searchsorted(ends, word_starts, side="right")
    covered = _in_repeated_windows(words, word_owner)

    line_ends = np.flatnonzero(points == 0x0A)
    line_starts = np.append(0, line_ends[:-1] + 1)
    has_word = np.searchsorted(word_starts, line_ends) > np.searchsorted(word_starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(ends, line_starts, side="right")
    again = _repeated(span_hashes(points, line_starts, line_ends), line_owner, "first")

    letters = classes == LETTER
    return {
        "n_words": per_text(word_owner),
        "word_chars": total(~blank),
        "n_symbols": total(IS_SYMBOL[points]),
        "n_lines": per_text(line_owner),
        "n_dup_lines": per_text(line_owner, again),
        "n_repeat_words": per_text(word_owner, covered),
        "n_letters": total(letters),
        "n_capitals": total(capital_letters()[points]),
        "n_digits": total(classes == NUMBER),
        "n_marks": total(~blank & ~letters & (classes != NUMBER)),
    }


STATISTICS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">"


def measure(text: Column) -> Column:
    """A struct of the counts of a text column (see ``STATISTICS``); null and empty texts have none of anything."""

    @F.arrow_udf(STATISTICS_TYPE)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            groups = text_groups(texts_of(batch))
            parts = [long_text_statistics(group[0]) if len(group[0]) > GROUP_CHARS else text_statistics(group) for group in groups]
            columns = [np.concatenate([np.zeros(0, np.int64), *(p[name] for p in parts)]).astype(np.int64) for name in STATISTICS]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))

    return counts(text)


def base_failed(counts: Column, least_words: int = 10, most_repeated: int = 20) -> Column:
    """Fewer than ``least_words`` words, or more than ``most_repeated`` per cent of them in repeated windows."""
    return (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])


#: Texts count as if they had this many more words of five plain letters, so short ones are not judged by chance.
PRIOR_WORDS = 60
#: Added to every deviation, so that a group of texts that are all but equal still allows for some difference.
LEAST_DEVIATION = 0.005
#: A group's estimate counts as much as that of its language when it has this many different texts.
PRIOR_ROWS = 30
#: Rows of one language and source are spread over this many keys where they meet their estimate.
SALTS = 16
DIMENSIONS = 4
#: Median squared distance of normally distributed vectors of so many dimensions from their mean.
USUAL_DISTANCE = 3.357


def rates(counts: Column) -> list[Column]:
    """The compared vector: log of the mean word length, and root of the shares of symbols, capitals and other marks."""
    chars = counts["word_chars"] + 5 * PRIOR_WORDS
    share = lambda name, of: F.sqrt(counts[name] / of)
    return [F.log(chars / (counts["n_words"] + PRIOR_WORDS)), share("n_symbols", chars), share("n_capitals", counts["n_letters"] + 5 * PRIOR_WORDS), share("n_marks", chars)]


def kind_of(columns: list[str]) -> Column:
    """One text for the values of the columns, null unlike any value."""
    return F.to_json(F.struct(*columns))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _inverse(covariances: pa.Array) -> pa.Array:
    matrices = np.array(covariances.to_pylist(), dtype=np.float64).reshape(-1, DIMENSIONS, DIMENSIONS)
    inverse = np.linalg.inv(matrices + np.eye(DIMENSIONS) * LEAST_DEVIATION**2)
    return pa.array(list(inverse.reshape(-1, DIMENSIONS * DIMENSIONS)), pa.list_(pa.float64()))


def _distance(x: list[Column]) -> Column:
    """The squared Mahalanobis distance of ``x`` from the columns ``mean`` and ``precision``."""
    off = [value - F.get("mean", F.lit(i)) for i, value in enumerate(x)]
    return sum(off[i] * off[j] * F.get("precision", F.lit(i * DIMENSIONS + j)) for i in range(DIMENSIONS) for j in range(DIMENSIONS))


def _with_estimate(rows: DataFrame, estimate: DataFrame, salt: Column) -> DataFrame:
    """Join rows with the estimate of their ``kind``; a kind with very many rows is spread by ``salt``."""
    salted = estimate.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return rows.withColumn("salt", F.pmod(salt, F.lit(SALTS)).cast("int")).join(salted, ["kind", "salt"], "left").drop("salt")


def _towards(own: str, shared: str) -> Column:
    """A kind's numbers drawn towards those of its language, the more so the fewer texts it has."""
    return F.zip_with(own, shared, lambda a, b: (F.col("n") * a + PRIOR_ROWS * b) / (F.col("n") + PRIOR_ROWS)).alias(own)


def learn_kinds(measured: DataFrame, steps: int = 4) -> DataFrame:
    """A robust mean, inverse covariance and typical squared distance for each language and source.

    ``measured`` has lang, source and ``counts`` (see ``measure``). The estimates are those of the half of a
    kind's texts that lie closest together (minimum covariance determinant), found in ``steps`` steps, each of which keeps
    the half nearest to the estimate before. Texts with equal statistics, such as copies, count once. Small kinds
    are drawn towards their language. Columns: kind, mean, precision, typical; one row per language and source.
    """
    names = [f"x{i}" for i in range(DIMENSIONS)]
    x, numbers = [F.col(n) for n in names], range(DIMENSIONS)
    passed = measured.where(~base_failed(F.col("counts")))
    vectors = passed.select(kind_of(["lang"]).alias("language"), kind_of(["lang", "source"]).alias("kind"), *(v.alias(n) for v, n in zip(rates(F.col("counts")), names)))
    vectors = written(vectors.distinct(), "quality-vectors")

    quartiles = vectors.groupBy("language").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names))
    spread = [F.pow((F.get(n, F.lit(2)) - F.get(n, F.lit(0))) / 1.35, 2) for n in names]
    diagonal = F.array(*(spread[i] if i == j else F.lit(0.0) for i in numbers for j in numbers))
    start = quartiles.select("language", F.array(*(F.get(n, F.lit(1)) for n in names)).alias("mean"), _inverse(diagonal).alias("precision"))
    estimate = vectors.select("language", "kind").distinct().join(start, "language").drop("language")
    for step in range(steps + 1):
        estimate = written(estimate, "quality-estimate")
        near = _with_estimate(vectors, estimate, F.xxhash64(*names)).select("language", "kind", *names, _distance(x).alias("d"))
        near = written(near, "quality-distances")
        typical = near.groupBy("language", "kind").agg(F.count("*").alias("n"), F.array(F.percentile_approx("d", 0.5, 1000)).alias("typical"))
        if step < steps:
            half = _with_estimate(near, typical.select("kind", "typical"), F.xxhash64(*names)).where(F.col("d") <= F.get("typical", F.lit(0)))
            own = half.groupBy("language", "kind").agg(
                F.count("*").alias("n"), F.array(*map(F.avg, names)).alias("mean"), F.array(*(F.covar_pop(a, b) for a in names for b in names)).alias("covariance")
            )
            drawn = _drawn(own, {"mean": DIMENSIONS, "covariance": DIMENSIONS**2})
            estimate = drawn.select("kind", "mean", _inverse("covariance").alias("precision"))
    typical = _drawn(typical, {"typical": 1}).select("kind", F.get("typical", F.lit(0)).alias("typical"))
    return written(estimate.join(typical, "kind"), "quality-limits")


def _drawn(own: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Each kind's arrays (named and sized by ``sizes``), drawn towards their average over the kind's language."""
    own = written(own, "quality-kinds")
    averages = [F.array(*(F.sum(F.col("n") * F.get(name, F.lit(i))) / F.sum("n") for i in range(size))).alias(f"all_{name}") for name, size in sizes.items()]
    return own.join(own.groupBy("language").agg(*averages), "language").select("kind", *(_towards(name, f"all_{name}") for name in sizes))


def judge(measured: DataFrame, kinds: DataFrame, most: float = 100.0) -> DataFrame:
    """Add ``base_failed`` and ``kept``: a text is dropped by the fixed limits, or when its squared distance
    exceeds ``most`` times what is typical of its kind. ``measured`` has lang, source and ``counts``; its other
    columns may have any names."""
    rows = measured.select(F.struct("*").alias("row"), kind_of(["lang", "source"]).alias("kind"), F.col("counts").alias("own"))
    # A salt made from the counts would have them taken twice.
    joined = _with_estimate(rows, kinds, F.spark_partition_id())
    far = F.coalesce(_distance(rates(F.col("own"))) > most * F.greatest("typical", F.lit(USUAL_DISTANCE)), F.lit(False))
    failed = base_failed(F.col("own"))
    return joined.select(*(F.col("row")[c].alias(c) for c in measured.columns), failed.alias("base_failed"), (~failed & ~far).alias("kept"))
