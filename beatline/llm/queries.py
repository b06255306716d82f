"""Jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url) as ``<name>.parquet``. Every job
covers its whole table and returns digests of what its operator gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.byte_bpe import default_vocabulary, read_rank_file, round_trip
from beatline.llm.collocations import mine_collocations
from beatline.llm.languages import identify, learn_profiles
from beatline.llm.line_dedup import remove_boilerplate
from beatline.llm.near_duplicates import near_duplicates
from beatline.llm.packing import pack
from beatline.llm.quality import judge, learn_kinds, measure
from beatline.llm.tables import documents, written
from beatline.llm.token_counts import count_tokens
from beatline.llm.token_files import read_token_files, write_token_files
from beatline.llm.tokenizer_file import read_tokenizer_file
from beatline.llm.toxicity import learn, score
from beatline.llm.url_filters import judge_urls
from beatline.llm.vector_search import top_vectors
from beatline.session import work_dir


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of token ids, with digests of the ids and of the bytes they decode to."""
    ranks = read_rank_file(default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, data_dir).select("doc_id", round_trip(F.col("text"), ranks).alias("coded")).select("doc_id", "coded.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files in the order of doc_id; each document's place and checksum as read back."""
    path = work_dir(spark, "token-files")
    tokenizer = read_tokenizer_file(default_vocabulary("byte_bpe_50k.json"))
    write_token_files(documents(spark, data_dir), path, tokenizer, end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = read_tokenizer_file(default_vocabulary("word_bpe_49k.json"))
    counted = documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into sequences of 2,048 tokens: where each piece lies, with a checksum of its ids."""
    tokenizer = read_tokenizer_file(default_vocabulary("byte_bpe_50k.json"))
    pieces = pack(documents(spark, data_dir), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and whether it is kept."""
    measured = written(documents(spark, data_dir).select("doc_id", "lang", "source", measure(F.col("text")).alias("counts")), "quality-counts")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured, learn_kinds(measured)).select("doc_id", *(f"counts.{name}" for name in shown), "base_failed", "kept")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by profiles learned from three quarters of the labelled documents; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


#: Hosts and paths with their verdicts; an entry also holds for subdomains and longer paths.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict by ``URL_RULES``."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def remove_document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that occur in ten sources or more, and how many lines went."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs, removed="n_removed").select("doc_id", "n_removed", "text")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth vec_id, with components in steps of 1/256."""
    x = F.col("embedding")
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    finite = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform(x, lambda v: F.floor(256 * v.cast("double"))).alias("vector"))
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by three-word shingles with a similarity of 0.85 or more."""
    return near_duplicates(documents(spark, data_dir), size=3, per_cent=85)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled documents; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    classifier = learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mine_document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 best collocations over all documents."""
    return mine_collocations(documents(spark, data_dir))
