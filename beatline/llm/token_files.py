"""Token ids of a corpus in a compact file format, in the order of document ids.

A dataset of token ids is a folder with two Parquet tables:

``frequencies``  id, count: how often each token id occurs in the corpus
``blocks``       one row per block of whole documents, in folders ``part=0, 1, ...`` whose order is
                 that of the document ids: ``block`` (place within its part), ``start`` (ids of all
                 documents before the block), ``doc_ids``, ``doc_tokens`` (ids of each document) and
                 ``segments``, the ids coded by rANS (see ``range_coding``)

The frequencies are shared by all blocks, so each segment decodes on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.arrays import ENCODING_CHARS, offsets_of, text_groups, texts_of
from beatline.llm.range_coding import FrequencyTable, Segment, decode, encode
from beatline.llm.tables import LARGE_ROWS, with_global_start, written
from beatline.llm.tokenizer_file import byte_level_tokenizer

SEGMENTS = "array<struct<n_ids:bigint,states:binary,words:binary,crc32:bigint>>"
BLOCKS = (
    "part int, block int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary,"
    " used_ids array<long>, id_counts array<long>"
)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document's ids."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def token_blocks(documents: DataFrame, tokenizer: str, end_id: int, cached_words: int = 250_000) -> DataFrame:
    """The documents' ids in blocks of whole documents, each part in the order of its rows (see ``BLOCKS``).

    ``documents`` has the columns doc_id and text. A null text has the end id alone.
    ``ids`` holds unsigned 32-bit integers, the lowest byte first. The last block of a task
    also says how often each id occurs in all blocks of the task.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = [column.split()[0] for column in BLOCKS.split(",")]

    def one_row(block: dict, counts: np.ndarray | None) -> pa.RecordBatch:
        used = None if counts is None else np.flatnonzero(counts)
        row = block | {"used_ids": used, "id_counts": None if used is None else counts[used]}
        kinds = {"part": pa.int32(), "block": pa.int32(), "part_start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row[n]], kinds.get(n, pa.list_(pa.int64()))) for n in names], names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start, number = byte_level_tokenizer(content.value, cached_words), TaskContext.get().partitionId(), 0, 0
        last, total = None, np.zeros(0, dtype=np.int64)
        for batch in batches:
            doc_ids, row = batch.column("doc_id").to_pylist(), 0
            for group in text_groups(texts_of(batch.column("text")), ENCODING_CHARS):
                ids, counts = _with_end(*coder.encode(group), end_id)
                if last:
                    yield one_row(last, None)
                last = {"part": part, "block": number, "part_start": start, "n_tokens": len(ids), "ids": ids.astype("<u4").tobytes()}
                last |= {"doc_ids": doc_ids[row : row + len(group)], "doc_tokens": counts}
                more = np.bincount(ids, minlength=len(total))
                more[: len(total)] += total
                row, start, number, total = row + len(group), start + len(ids), number + 1, more
        if last:
            yield one_row(last, total)

    return documents.select("doc_id", "text").mapInArrow(blocks, BLOCKS)


def count_ids(blocks: DataFrame) -> DataFrame:
    """How often each id occurs, from the sums that each task has left in its last block."""
    pairs = blocks.select(F.inline(F.arrays_zip(F.col("used_ids").alias("id"), F.col("id_counts").alias("count"))))
    return pairs.groupBy("id").agg(F.sum("count").alias("count"))


def _frequency_table(frequencies: DataFrame) -> FrequencyTable:
    """The table on Spark's driver; it has as many rows as the vocabulary has ids at most."""
    rows = frequencies.toArrow()
    return FrequencyTable(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode all documents (doc_id, text) in ascending order of doc_id, null first, and write them to a new folder."""
    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = written(token_blocks(ordered, tokenizer, end_id, cached_words=700_000), "token-blocks", **LARGE_ROWS)
    count_ids(blocks).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_frequency_table(spark.read.parquet(f"{path}/frequencies")))

    @F.arrow_udf(SEGMENTS)
    def coded(column: pa.Array) -> pa.Array:
        rows = [[vars(s) for s in encode(np.frombuffer(ids.as_buffer(), dtype="<u4"), table.value)] for ids in column]
        kind = pa.list_(pa.struct([("n_ids", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]))
        return pa.array(rows, kind)

    placed = with_global_start(blocks, F.col("part_start") + F.col("n_tokens"), "start")
    out = placed.select("part", "block", "start", "doc_ids", "doc_tokens", coded("ids").alias("segments"))
    out.sortWithinPartitions("part", "block").write.options(**LARGE_ROWS).partitionBy("part").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token ids: doc_id, start (ids before it), n_tokens, ids (as in ``token_blocks``)."""
    table = spark.sparkContext.broadcast(_frequency_table(spark.read.parquet(f"{path}/frequencies")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segments = [decode(Segment(**s), table.value) for s in row["segments"]]
                ids = np.concatenate(segments).astype("<u4").view(np.uint8)
                counts = np.array(row["doc_tokens"], dtype=np.int64)
                ends = offsets_of(counts)
                texts = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1]), pa.array(counts), texts], ["doc_id", "start", "n_tokens", "ids"]
                )

    schema = f"start long, doc_ids array<long>, doc_tokens array<long>, segments {SEGMENTS}, part int"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks").select("start", "doc_ids", "doc_tokens", "segments")
    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
