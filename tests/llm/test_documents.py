"""Operators on documents, vectors and URLs against brute force, on rows made up for the test."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from beatline.llm import near_duplicates as near
from beatline.llm import stages
from beatline.llm.components import components
from beatline.llm.languages import identify, learn_profiles
from beatline.llm.line_dedup import remove_boilerplate
from beatline.llm.quality import STATISTICS_TYPE, judge, learn_kinds, measure
from beatline.llm.url_filters import judge_urls
from beatline.llm.vector_search import top_vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, counts string, row string"


def _documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "s"), len(t or ""), "c", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def _words(seed, n, vocabulary=4000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def _components(texts, size, per_cent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= per_cent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


@pytest.mark.parametrize("chunk", [256, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near, "CHUNK_ROWS", chunk)
    texts = [None, "", " \n", "one two", "ONE  two", "one"]
    for group in range(6):
        words = _words(group, 120)
        for copy in range(10):
            changed = list(words)
            for k in range(copy % 4):
                changed[(17 * k + 11 * copy) % 120] = f"new{group}.{copy}.{k}"
            texts.append(" ".join(changed))
    found = sorted(near.near_duplicates(_documents(spark, texts), size=3, per_cent=85).collect())
    assert [r["component_id"] for r in found] == _components(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near.near_duplicates(_documents(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_boilerplate_is_cut_by_distinct_sites(spark):
    texts = [f"Menu\nown line {i}\n\n  Menu " + ("\nfew" if i < 9 else "") for i in range(12)] + [None, "", "Menu"]
    docs = _documents(spark, texts, sources={i: f"s{i}" for i in range(12)} | {12: None})
    found = {r["doc_id"]: r for r in remove_boilerplate(docs, least_sites=10, removed="cut").collect()}
    assert found[0]["text"] == "own line 0\n\nfew" and found[0]["cut"] == 2 and found[0]["row"] == "r"
    assert found[11]["text"] == "own line 11\n" and found[12]["text"] is None and found[13]["text"] == "" and found[14]["text"] == ""


def test_a_text_copied_to_many_sites_is_kept_once_and_whole(spark):
    article = "\n".join(" ".join(_words(line, 12)) for line in range(10))
    edited = article + "\nadded on one site"
    texts = [f"{article}\nMenu" for _ in range(12)] + [edited] + [f"Menu\n{' '.join(_words(100 + i, 30))}" for i in range(12)]
    docs = _documents(spark, texts, sources={i: f"s{i % 13}" for i in range(25)})
    cleaned = stages.cut_boilerplate(docs)
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert all(found[i] == article for i in range(12)) and found[12] == edited and found[13] == texts[13][5:]
    assert sorted(r["doc_id"] for r in stages.keep_one_of_each(cleaned).collect()) == [0, *range(13, 25)]


def test_lines_that_repeat_by_chance_are_no_boilerplate(spark):
    texts = [f"{' '.join(_words(i, 12))}\n" + {0: "And.", 1: "Menu", 2: "Menu", 3: "All rights reserved."}.get(i // 10 % 150, "") for i in range(1500)]
    docs = _documents(spark, texts, sources={i: f"s{i % 10}" for i in range(1500)})
    cut = {r["doc_id"] for r in remove_boilerplate(docs, removed="cut").where("cut > 0").collect()}
    assert cut == set(range(10, 40))


def test_quality_counts_and_outliers(spark):
    plain = [" ".join(_words(i, 60)).capitalize() + "." for i in range(80)]
    odd = [" ".join(w + "$$$" for w in _words(99, 60)), "a b c d e " * 8, "too short", None, "", "x\nx\n \n\nx #"]
    measured = _documents(spark, plain + odd).select("doc_id", "lang", "source", measure(F.col("text")).alias("counts"))
    found = {r["doc_id"]: r for r in judge(measured, learn_kinds(measured)).collect()}
    assert all(found[i]["kept"] for i in range(80)) and not any(found[i]["kept"] for i in range(80, 86))
    assert not found[80]["base_failed"] and found[81]["base_failed"] and found[81]["counts"]["n_repeat_words"] == 40
    assert (found[85]["counts"]["n_dup_lines"], found[85]["counts"]["n_symbols"], found[85]["counts"]["word_chars"]) == (1, 1, 4)


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_plain_ones(spark):
    r = random.Random(3)
    texts = ["".join(r.choices(["a", "b", "é", "\U0001F600", " ", "  ", "\n", "\t", "#", "$x", "\u00a0"], k=r.randrange(120))) for _ in range(200)]
    counted = _documents(spark, texts).select("doc_id", measure(F.col("text")).alias("c")).select("doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words")
    assert sorted(map(tuple, counted.collect())) == [(i, *_plain_counts(text)) for i, text in enumerate(texts)]


def _measured(spark, rows):
    """Counts of texts that differ in word length and capitals only; the columns are named as those of the estimate."""
    counts = [(i, source, (500, chars, 0, 1, 0, 0, chars, capitals, 0, 0)) for i, (source, chars, capitals) in enumerate(rows)]
    return spark.createDataFrame(counts, f"mean long, source string, counts {STATISTICS_TYPE}").selectExpr("*", "'en' as lang", "'x' as typical", "0 as precision")


def test_outliers_do_not_disturb_the_estimate_and_covariance_decides(spark):
    r = random.Random(4)
    # Long words come with many capitals. The crossed texts would pass if each number were judged by itself.
    level = [r.gauss(0, 1) for _ in range(400)]
    plain = [("s", round(2500 + 250 * x), round(1000 + 150 * x + r.gauss(0, 1))) for x in level]
    outliers = [("s", 9000 + i, 50) for i in range(120)]
    crossed = [("s", 3000, 700), ("s", 2000, 1300)]
    measured = _measured(spark, plain + outliers + crossed + [("s", 2500, 1000)] * 600 + [("tiny", 2500, 1000), ("tiny", 9000, 50)])
    kinds = learn_kinds(measured)
    mean = next(k["mean"] for k in kinds.collect() if '"s"' in k["kind"])
    assert abs(mean[0] - math.log((2500 + 300) / 560)) < 0.03
    judged = judge(measured, kinds)
    assert judged.columns == [*measured.columns, "base_failed", "kept"]
    dropped = {row["mean"] for row in judged.where("not kept").collect()}
    assert dropped == {*range(400, 522), 1123}
    assert judge(measured.limit(0), learn_kinds(measured.limit(0))).count() == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": ["the", "house", "with", "which", "thing"], "de": ["das", "haus", "nicht", "schule", "zeit"]}
    texts = [" ".join(random.Random(i).choices(words["en" if i % 2 else "de"], k=30)) for i in range(40)] + [None, "", "123 !?"]
    docs = _documents(spark, texts, langs={i: "en" if i % 2 else "de" for i in range(40)} | {40: None})
    profiles = learn_profiles(docs.where("doc_id < 20"))
    found = {r["doc_id"]: r["x"] for r in docs.select("doc_id", identify(F.col("text"), profiles).alias("x")).collect()}
    assert all(found[i]["lang"] == ("en" if i % 2 else "de") and 0 < found[i]["score"] <= 1 for i in range(40))
    assert all(tuple(found[i]) == ("und", 0.0) for i in range(40, 43))


def test_vector_search_equals_all_scores(spark):
    r = random.Random(5)
    rows = [(i, [r.randrange(-40, 40) for _ in range(16)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(8)]  # ties
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    expected = []
    for q, x in rows[::50]:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_vectors(vectors.where("vec_id % 50 = 0"), vectors).collect())) == sorted(expected)
    assert top_vectors(vectors.limit(1), vectors.limit(1)).count() == 0


def test_vectors_of_odd_sizes_and_repeated_queries(spark):
    rows = [(1, [3 * 10**9, 1]), (2, [10**7, 0]), (3, [1, 1]), (3, [1, 1]), (4, []), (5, [9, 9, 9]), (6, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(map(tuple, top_vectors(vectors.where("vec_id in (3, 5)"), vectors, k=2).collect()))
    assert found == [(3, 1, 1, 3 * 10**9 + 1)] * 2 + [(3, 2, 2, 10**7)] * 2
    with pytest.raises(Exception, match="too large for scores"):
        top_vectors(vectors.where("vec_id = 1"), vectors).collect()


def test_short_lines_stay_on_many_small_sites(spark):
    texts = [f"{' '.join(_words(i, 12))}\n" + ("And." if i % 65 == 0 else "") + ("\nMenu" if i % 10 else "") for i in range(1000)]
    docs = _documents(spark, texts, sources={i: f"s{i // 5}" for i in range(1000)})
    found = {r["doc_id"]: r["text"] for r in remove_boilerplate(docs).collect()}
    assert all(found[i] == text.replace("\nMenu", "") for i, text in enumerate(texts))


def test_small_sets_are_linked_surely():
    pairs = [(f"a{i} b c{i} d e f g h{i}", f"a{i} b c{i} d e f g h{i} i{i}") for i in range(500)]
    for i, pair in enumerate(pairs):
        assert near.linked(near.np.array([1, 2]), list(pair), near.np.array([1, 2]), 5, 80) == [(1, 2)], i


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "", "block")], "host string, path string, verdict string")
    urls = ["http://A.org/x1?q", "https://b.a.org/y", "ftp://aa.org/x", "http://c.com", "http://a.org", "a.org/x", None, "", "http://a.org/x1?q"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = [tuple(r)[3:] for r in sorted(judge_urls(pages, rules).collect(), key=lambda r: r["page_id"])]
    assert found == [("a.org/x", "block"), ("org/", "allow"), ("org/", "allow"), ("com", "block"), *[(None, "allow")] * 4, ("a.org/x", "block")]


def test_stages_keep_columns_and_take_odd_rows(spark):
    docs = _documents(spark, [" ".join(_words(i, 50)) for i in range(40)] + [None, "", " ".join(_words(3, 50))], langs={1: None})
    for stage in (stages.keep_good_quality, stages.keep_known_languages, stages.cut_boilerplate, stages.keep_one_of_each):
        assert stage(docs.limit(0)).count() == 0
        docs = stage(docs)
        assert docs.columns == [c.split()[0] for c in DOCUMENT.split(", ")]
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(40))
