"""Removing boilerplate lines: lines that occur on many distinct sites.

How far a line spreads is first estimated: a HyperLogLog sketch of its sites
is built for each line's hash, and sketches merge as they are aggregated, so
a line on every page costs one small sketch per task. Lines whose estimate
lies near the threshold are then counted exactly.

A text that was copied to many sites spreads its lines as boilerplate does, but
its copies hold little else. So the sites of a widespread line are counted once
more, over the documents that have mostly other text. Copies stay whole, to be
found as copies, and lose only the lines that other documents have too.

A site counts for a line when a set share of its documents has the line. Lines
that repeat by chance keep their share as a corpus grows, while the number of
sites they were seen on rises. Short lines repeat by chance far more often, so
they need a larger share, and two documents of any site that has more than two.

Lines compare without the white space around them. Lines of white space alone
are never boilerplate. A document keeps its other lines as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.tables import written

#: Sketches have 2^8 registers, for a standard error of about 6.5 per cent.
SKETCH_BITS = 8
STANDARD_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)
#: A site counts for a line that this share of its documents has; lines of fewer than SHORT characters need the larger one.
LEAST_SHARE, LEAST_SHARE_SHORT = 0.001, 0.01
SHORT = 20


def trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def line_key(line: Column) -> Column:
    return F.xxhash64(trimmed(line))


def site_of(column: str) -> Column:
    """The site as text; a null one is a site like any other."""
    return F.coalesce(F.col(column).cast("string"), F.lit("\0")).alias("site")


def document_lines(documents: DataFrame, site: str) -> DataFrame:
    """Each document's lines that are not blank.

    Columns: row (a number for the document's row), doc_id, site, key, length, short (whether it
    has fewer than ``SHORT`` characters without the white space around it), and total, the text's length.
    """
    # Split and measured before the lines are dealt out: a text's length is then found once, not for each line.
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", site_of(site), F.length("text").alias("total"), F.split("text", "\n").alias("lines"))
    each = rows.select("row", "doc_id", "site", "total", F.explode("lines").alias("line")).where(r"line rlike '\\S'")
    line = F.col("line")
    return each.select("row", "doc_id", "site", line_key(line).alias("key"), F.length(line).alias("length"), (F.length(trimmed(line)) < SHORT).alias("short"), "total")


def widespread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """Keys of the lines that occur on ``least_sites`` distinct sites or more; ``lines`` has the columns key and site."""
    sketched = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    sure, possible = least_sites * (1 + 4 * STANDARD_ERROR), least_sites * (1 - 4 * STANDARD_ERROR)
    spread = written(sketched.where(F.col("sites") >= possible), "line-spread")
    near = lines.join(spread.where(F.col("sites") <= sure), "key", "left_semi")
    exact = near.select("key", "site").distinct().groupBy("key").agg(F.count("*").alias("sites"))
    return spread.where(F.col("sites") > sure).select("key").union(exact.where(F.col("sites") >= least_sites).select("key"))


def boilerplate_lines(found: DataFrame, sizes: DataFrame, least_sites: int) -> DataFrame:
    """Keys of the lines that ``least_sites`` sites or more have in a set share of their documents, in ones of mostly other text.

    ``found`` holds the widespread lines, with the columns of ``document_lines``; ``sizes`` has
    each site's number of documents.
    """
    copies = found.groupBy("row").agg(F.sum("length").alias("shared"), F.max("total").alias("total")).where("2 * shared > total")
    carriers = found.join(copies, "row", "left_anti").select("row", "key", "site", "short").distinct()
    carried = carriers.groupBy("key", "site").agg(F.count("*").alias("n"), F.max("short").alias("short"))
    share = F.when(F.col("short"), LEAST_SHARE_SHORT).otherwise(LEAST_SHARE)
    by_chance = F.col("short") & (F.col("documents") > 2) & (F.col("n") < 2)
    often = carried.join(sizes, "site").where((F.col("n") >= share * F.col("documents")) & ~by_chance)
    return often.groupBy("key").agg(F.count("*").alias("sites")).where(F.col("sites") >= least_sites).select("key")


def remove_boilerplate(documents: DataFrame, least_sites: int = 10, site: str = "source", removed: str | None = None) -> DataFrame:
    """The documents with boilerplate lines cut out of ``text``; all columns stay, in their order.

    ``documents`` has doc_id, text and the column named by ``site``. ``removed`` names a new
    column for the number of lines cut. A null text stays null; a text of boilerplate alone
    becomes empty. Rows that share a doc_id are each cleaned by their own text.
    """
    lines = written(document_lines(documents, site), "document-lines")
    widespread = written(widespread_lines(lines, least_sites), "widespread-lines")
    found = written(lines.join(widespread, "key", "left_semi"), "widespread-lines-found")
    sizes = written(documents.groupBy(site_of(site)).agg(F.count("*").alias("documents")), "site-sizes")
    common = written(boilerplate_lines(found, sizes, least_sites), "boilerplate-lines")
    cut = found.join(common, "key", "left_semi").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys"))

    row = documents.select("doc_id", F.struct("*").alias("row"), F.split("text", "\n").alias("lines"))
    # Always by a shuffle: which documents have such lines is a table that grows with the corpus.
    joined = row.join(cut.hint("merge"), row["doc_id"].eqNullSafe(cut["id"]), "left")
    left = F.when(F.col("keys").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("keys", line_key(x))))
    out = joined.select("row", "lines", left.alias("left"))
    columns = [F.array_join("left", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    if removed:
        columns.append(F.greatest(F.size("lines") - F.size("left"), F.lit(0)).cast("long").alias(removed))
    return out.select(*columns)
