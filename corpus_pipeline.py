"""From raw documents to packed training sequences, one stage after another.

``STAGES`` lists each stage's name and function of (spark, docs, data_dir).
What a stage returns is written as Parquet and read again as the next one's
documents, so a stage that was finished is never run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.llm import stages
from beatline.llm.byte_bpe import default_vocabulary
from beatline.llm.packing import pack
from beatline.llm.tables import documents, written
from beatline.llm.tokenizer_file import read_tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.keep_good_quality(docs)


def language_identification(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.keep_known_languages(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.cut_boilerplate(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack(docs, read_tokenizer_file(default_vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("line deduplication", line_deduplication),
    ("near deduplication", near_deduplication),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
