"""Exact search for the vectors with the highest inner product, by MaxScore.

A query's terms are the dimensions in which it is not zero, and a term's
posting list holds every vector's value there. Each term has a score bound:
how much it can add at most within a shard of vectors. Terms are split by
these bounds. The essential ones are traversed for all vectors of the shard;
the others are probed one at a time, only for vectors that can still reach the
lowest score among the best so far. Each shard gives its best vectors for every
query, and these are merged.

Values are integers, so scores and ties are exact; equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.tables import written

SHARD_ROWS = 8192
BLOCK = "block long, length long, width long, ids array<long>, vectors binary"


class Shard:
    """Posting lists of some vectors, one per dimension, with the smallest and largest value of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T.astype(np.int64))
        self.least, self.most = self.postings.min(axis=1), self.postings.max(axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best vectors, without the query's own."""
        # A term's bound is the range of what it adds, as values may be negative.
        most = np.maximum(query * self.least, query * self.most)
        bounds = most - np.minimum(query * self.least, query * self.most)
        terms = np.argsort(-bounds, kind="stable")
        terms = terms[query[terms] != 0]
        left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
        reach = np.cumsum(most[terms][::-1])[::-1]
        own = self.ids == query_id
        # The first terms, which hold half of all bounds, give a first guess at the best; its full scores set the threshold.
        essential = int(np.searchsorted(-left, -left[0] / 2)) if len(terms) else 0
        scores = query[terms[:essential]] @ self.postings[terms[:essential]]
        scores[own] = np.iinfo(np.int64).min // 2
        k = min(k, len(scores) - int(own.sum()))
        if k < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        guess = np.argpartition(-scores, k - 1)[:k]
        threshold = (query @ self.postings[:, guess]).min()
        places = np.flatnonzero(~own)
        scores = scores[places]
        for i in range(essential, len(terms)):
            alive = scores + reach[i] >= threshold
            if not alive.all():
                places, scores = places[alive], scores[alive]
            scores = scores + query[terms[i]] * self.postings[terms[i], places]
        order = np.lexsort((self.ids[places], -scores))[:k]
        return places[order], scores[order]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """The vectors in numbered blocks of ``rows`` at most, each of one ``length``, as integers of ``width`` bytes."""
    parts = max(1, -(-vectors.count() // rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def out(length: int) -> pa.RecordBatch:
            nonlocal number
            ids, values = held.pop(length)
            data = np.stack(values).astype(np.int64)
            width = 4 if np.abs(data).max() < 2**31 else 8
            row = [number, length, width, ids, data.astype(f"<i{width}").tobytes()]
            number += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row, kinds)], ["block", "length", "width", "ids", "vectors"])

        for batch in batches:
            for i, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                length = len(vector.values)
                ids, values = held.setdefault(length, ([], []))
                ids.append(i)
                values.append(vector.values.to_numpy())
                if len(ids) == rows:
                    yield out(length)
        for length in list(held):
            yield out(length)

    return vectors.where("size(vector) > 0").repartition(parts).mapInArrow(pack, BLOCK)


def _unpack(vectors: bytes, width: int, length: int) -> np.ndarray:
    return np.frombuffer(vectors, dtype=f"<i{width}").reshape(-1, length).astype(np.int64)


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and vector, an array of integers without nulls. A query meets the vectors of its own
    length, and is never its own result. Null and empty vectors take no part. Fewer vectors than ``k`` give fewer rows.
    Rows that repeat a vec_id count as vectors of their own, and repeated queries each get their results.
    Values so large that a score could pass 64 bits are an error.
    """
    shards = written(_blocks(vectors.select("vec_id", "vector"), SHARD_ROWS), "vector-shards")
    asked = written(_blocks(queries.select("vec_id", "vector"), SHARD_ROWS), "vector-queries")
    numbers = shards.select(F.col("block").alias("shard"), F.col("length").alias("shard_length")).distinct()
    # Each block of queries goes to every shard: pairs of blocks, not of rows.
    sent = asked.select("length", *(F.col(c).alias(f"query_{c}") for c in ("block", "width", "ids", "vectors"))).join(F.broadcast(numbers), F.col("length") == F.col("shard_length"))
    pairs = sent.drop("length").join(shards, F.col("shard") == F.col("block")).drop("shard", "shard_length", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, asking = _unpack(row["vectors"], row["width"], row["length"]), _unpack(row["query_vectors"], row["query_width"], row["length"])
                if row["length"] * int(np.abs(values).max()) * int(np.abs(asking).max()) >= 2**61:
                    raise ValueError("the values of the vectors are too large for scores of 64 bits")
                shard = Shard(np.array(row["ids"], dtype=np.int64), values)
                found = [shard.best(q, v, k) for q, v in zip(row["query_ids"], asking)]
                sizes = [len(places) for places, _ in found]
                places, scores = (np.concatenate(part) for part in zip(*found))
                columns = {
                    "query_block": np.full(len(places), row["query_block"]),
                    "query_place": np.repeat(np.arange(len(found)), sizes),
                    "query_id": np.repeat(row["query_ids"], sizes),
                    "vec_id": shard.ids[places],
                    "score": scores,
                }
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns.values()], list(columns))

    order = Window.partitionBy("query_block", "query_place").orderBy(F.desc("score"), "vec_id")
    best = pairs.mapInArrow(search, "query_block long, query_place long, query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
