"""URL filters against a plain search through all rules, on URLs made up for the test."""

import random
import re

import pytest

from beatline.llm.url_filters import BROADCAST_CHARS, judge_urls

RULE = "host string, path string, verdict string"
PAGE = "page_id long, url string, verdict string, salt string"


def _judge(url, rules):
    """The longest rule that fits a URL, with its verdict."""
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    fits = [(len(h + p), v, h + p) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host.lower(), path, rule, verdict


@pytest.mark.parametrize("broadcast_chars", [BROADCAST_CHARS, 0])
def test_verdicts_equal_a_search_through_all_rules(spark, broadcast_chars):
    r = random.Random(5)
    hosts = ["com", "a.com", "b.a.com", "org", "x.org", "aa.com"]
    paths = ["/", "/a", "/a/", "/a/b", "/b?c", "/c"]
    rules = [(h, p, r.choice(["allow", "block"])) for h in hosts for p in paths if r.random() < 0.4]
    # Equal rules with both verdicts, and one site with most of the pages.
    rules += [("org", "/c", "allow"), ("org", "/c", "block")]
    urls = [f"http://{r.choice(hosts)}{r.choice(paths)}{r.choice(['', 'b', '?q', '#f'])}" for _ in range(150)]
    urls += ["https://B.A.com/a/b"] * 150 + [None, "", "://", "http://", "a.com/a", "http://a.com/a" + "b" * 200_000, "x://http://org/c\n/"]
    pages = spark.createDataFrame([(i, u, "v", "s") for i, u in enumerate(urls)], PAGE)
    judged = judge_urls(pages, spark.createDataFrame(rules, RULE), broadcast_chars=broadcast_chars)
    assert judged.columns == ["page_id", "host", "path", "rule", "verdict"]
    found = {row["page_id"]: tuple(row)[1:] for row in judged.collect()}
    assert found == {i: _judge(u, rules) for i, u in enumerate(urls)}


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "v", "s")], PAGE)
    rules = spark.createDataFrame([("com", "/", "block")], RULE)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
