"""Judging URLs by a list of sites and paths.

An entry of the list is a host with a path. It fits its host and every
subdomain, for all URLs whose path starts with the entry's path; of several
that fit, the longest decides. A URL's possible entries are its host and
parent domains, each with the URL's path cut to the lengths that occur in the list.

A blocked Bloom filter of the listed entries is tried first: each key sets and
tests a few bits of a single 64-bit block. Only possible hits go on to an exact
hash join, which removes false positives. The filter's size is bounded, so it
can be broadcast whatever the list's length; a longer list only lets more false positives through.
A short list is broadcast for the join as well. For a longer one both sides are dealt by
key and a salt, so a host with a large share of all pages is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 3
MOST_BLOCKS = 1 << 20
#: A list is broadcast up to this many characters, with 32 more counted for each key.
BROADCAST_CHARS = 8_000_000
SALTS = 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block, from parts of its hash that the block's number hardly depends on."""
    word = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(F.xxhash64(key), 30 + 6 * i).bitwiseAND(63).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the blocks of the filter, an array of longs, from the column ``key``."""
    words = keys.select(_block(F.col("key"), blocks).alias("block"), _bits(F.col("key")).alias("bits"))
    empty = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    words = words.union(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "bits"))), lambda w: w["bits"]).alias("filter"))


def _with_verdicts(possible: DataFrame, listed: DataFrame, small: bool) -> DataFrame:
    """Add the verdict of each row's key, null for keys that are not listed and for the null key."""
    if small:
        return possible.join(F.broadcast(listed), "key", "left")
    copies = listed.withColumn("salt", F.explode(F.array(*(F.lit(i).cast("long") for i in range(SALTS)))))
    # Null keys match nothing, so each may have a salt of its own.
    salt = F.when(F.col("key").isNull(), F.col("row")).otherwise(F.pmod("row", F.lit(SALTS)))
    return possible.withColumn("salt", salt).join(copies, ["key", "salt"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow", broadcast_chars: int = BROADCAST_CHARS) -> DataFrame:
    """Each page's host, path, deciding rule and verdict.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict (a path begins with
    ``/`` or is empty). Other columns are left out. A URL that no rule fits has a null rule and
    the verdict ``unlisted``, as has a null URL; repeated rows each get their row. Of equal
    rules with different verdicts the one that sorts last decides, so ``block`` beats ``allow``.
    """
    listed = rules.where("host is not null").select(F.concat("host", F.coalesce("path", F.lit(""))).alias("key"), "path", "verdict")
    listed = listed.groupBy("key").agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("size"))
    # One number per length of path in the list, however many rules there are.
    lengths = sorted(row["size"] or 0 for row in listed.select("size").distinct().toLocalIterator())
    n_keys, chars = listed.agg(F.count("*"), F.coalesce(F.sum(F.length("key") + 32), F.lit(0))).first()
    blocks = max(1, min(MOST_BLOCKS, n_keys // 4))
    bloom = bloom_filter(listed, blocks).scalar()

    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    cuts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(cuts, lambda n: F.concat(d, F.substr(F.col("path"), F.lit(1), n)))))

    judged = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # The null key keeps a page that has no possible hit.
    tried = judged.select("*", F.explode(F.concat(F.array(F.lit(None).cast("string")), keys)).alias("key"))
    key = F.col("key")
    possible = tried.where(key.isNull() | (F.get(bloom, _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)))
    hits = _with_verdicts(possible, listed.select("key", "verdict"), chars <= broadcast_chars)
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("key").alias("size"), "verdict", "key")))
    found = hits.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    return found.select("page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))
