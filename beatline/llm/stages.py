"""Steps that turn raw documents into a training corpus.

Each step takes and returns documents with all their columns, among them
doc_id, text, lang and source. It judges every document it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.languages import UNKNOWN, identify, learn_profiles
from beatline.llm.line_dedup import remove_boilerplate
from beatline.llm.near_duplicates import near_duplicates
from beatline.llm.quality import judge, learn_kinds, measure
from beatline.llm.tables import written


def keep_good_quality(documents: DataFrame) -> DataFrame:
    """Without the documents that fail the fixed limits or are outliers among texts of their language and source."""
    measured = measure(F.col("text")).alias("counts")
    kinds = learn_kinds(written(documents.select("lang", "source", measured), "quality-counts"))
    judged = judge(documents.select(F.struct("*").alias("row"), "lang", "source", measured), kinds)
    return judged.where("kept").select("row.*")


def keep_known_languages(documents: DataFrame, least_score: float = 0.25) -> DataFrame:
    """Without the documents that resemble no language; a missing ``lang`` is filled with the one found.

    The profiles are learned from the documents that have a language. If none has, all stay as they are.
    """
    profiles = learn_profiles(documents.select("text", "lang"))
    if not profiles.languages:
        return documents
    found = documents.select(F.struct("*").alias("row"), identify(F.col("text"), profiles).alias("found"))
    known = found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score))
    filled = F.coalesce("row.lang", "found.lang").alias("lang")
    return known.select(*(filled if c == "lang" else F.col("row")[c].alias(c) for c in documents.columns))


def cut_boilerplate(documents: DataFrame) -> DataFrame:
    """Without the lines that occur in many sources, nor the documents of which nothing else is left; a column ``n_chars`` is brought up to date."""
    cut = "".join(documents.columns) + "_cut"  # no column has this name
    cleaned = remove_boilerplate(documents, removed=cut)
    left = cleaned.where((F.col(cut) == 0) | F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))).drop(cut)
    return left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else left


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8; rows without a doc_id stay."""
    copies = near_duplicates(documents).where("not kept").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
