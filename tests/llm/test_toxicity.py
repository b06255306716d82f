"""The toxicity classifier: accuracy on texts it never saw, and odd input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatline.llm.toxicity import PART_CHARS, Network, _gradients, learn, pooled_answers, read_words, score

MILD = {"en": "the river house and green morning of a small town", "de": "der fluss und das haus am grünen morgen einer stadt"}
#: Made-up insults: what the classifier has to find.
RUDE = {"en": ["grumblefool", "snotbrain"], "de": ["dumpfkopfel", "schnarchnas"]}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    out = []
    for i in range(900):
        lang = r.choice(["en", "de"])
        words = r.choices(MILD[lang].split(), k=r.randint(8, 120))
        if toxic := int(r.random() < 0.3):
            for _ in range(2):
                words.insert(r.randrange(len(words)), r.choice(RUDE[lang]) + r.choice(["", "s", "ed"]))
        out.append((i, " ".join(words), lang, toxic))
    return out


@pytest.fixture(scope="module")
def classifier(spark, rows):
    known = spark.createDataFrame([r for r in rows if r[0] % 3], "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1, None), (None, 1), (5000, 1), (1, None)], "doc_id long, toxic int")
    return learn(known.drop("toxic"), known.select("doc_id", "toxic").unionByName(odd))


def test_finds_toxic_texts_it_never_saw(spark, rows, classifier):
    unseen = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows if r[0] % 3 == 0], "doc_id long, text string, toxic int")
    judged = unseen.select("toxic", score(F.col("text"), classifier).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in judged]) > 0.97


def test_odd_texts(spark, classifier):
    rude = "grumblefool snotbrain "
    texts = [None, "", "123 !?", "the river", rude, "the green river " * (2 * PART_CHARS // 16) + rude * 5]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "id int, text string, score double")
    found = [r[0] for r in docs.orderBy("id").select(score(F.col("text"), classifier)).collect()]
    assert found[0] == found[1] == found[2] and all(0 <= x <= 1 for x in found)
    assert found[4] > 0.5 > found[3]
    assert found[5] > found[3]


def test_without_labels_no_text_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    untrained = learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in docs.select(score(F.col("text"), untrained)).collect())


def test_slopes_are_those_of_the_loss():
    texts, labels = ["a bad word here", "some quite good words " * 20, "", "bad"], np.array([1.0, 0.0, 0.0, 1.0])
    network = Network(1)
    network.embeddings *= 5  # far from zero, so that a small step changes no maximum

    def loss():
        highest, total, counts = pooled_answers(network, texts)
        pooled = np.stack([highest, total / np.maximum(counts, 1)[:, None, None]], axis=1)
        sums = network.sum(pooled).astype(np.float64)
        return np.mean(np.logaddexp(0, sums) - labels * sums)

    for parameter, slopes in zip(network.parameters()[1:], _gradients(network, read_words(texts), labels)[1:]):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        before, step = parameter[at], 2e-3
        parameter[at] = before + step
        above = loss()
        parameter[at] = before - step
        below = loss()
        parameter[at] = before
        assert slopes[at] == pytest.approx((above - below) / (2 * step), rel=0.05, abs=1e-4)
