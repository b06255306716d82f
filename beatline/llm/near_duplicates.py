"""Near-duplicate documents by the overlap of their word shingles.

1. Every text becomes a set of shingles and a HyperMinHash sketch. Bands of
   registers give its bucket keys. Texts with equal sets are one class from here on.
2. Classes that share a bucket are candidates; candidates joined by any chain
   of buckets form a cluster.
3. Clusters are dealt in chunks of bounded size. Within a chunk, sketches give an
   estimate for every pair, and pairs that may be similar enough are verified on
   their full sets. A chunk gives only the links that join its documents, not all pairs.
4. Clusters of one chunk are done. Larger ones are dealt in two random orders, which
   joins what is alike throughout; then every two chunks are compared that hold
   different components, so no link between components is missed.

The result is exact but for pairs that share no bucket: at a similarity of 0.85
about 4 in 100,000, at 0.8 about 3 in 1,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.arrays import mix, text_groups, texts_of
from beatline.llm.components import components
from beatline.llm.shingles import REGISTERS, estimate, shingle_sets, sketches
from beatline.llm.tables import with_group_value, written

BAND_REGISTERS = 8
CHUNK_ROWS = 256
#: Estimates may fall this far below the wanted similarity, about four standard errors.
MARGIN = 0.1
#: Sets with fewer shingles are compared without an estimate, which is less sure for them.
SMALL_SET = 64
SIGNATURE = "doc_id long, n_shingles long, low long, high long, bands array<long>"


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit digest of the set and its bucket keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for group in text_groups(texts_of(batch.column("text"))):
                hashes, offsets = shingle_sets(group, size)
                sums = [np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (mix(hashes), mix(hashes ^ np.uint64(0x5BD1E995)))]
                digests = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                bands = sketches(hashes, offsets).reshape(-1, BAND_REGISTERS).view(np.uint64)
                keys = mix(mix(bands[:, 0]) + bands[:, 1]).reshape(len(group), -1) + np.arange(REGISTERS // BAND_REGISTERS, dtype=np.uint64)
                ends = pa.array(np.arange(len(group) + 1, dtype=np.int32) * keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(group)).cast(pa.int64()), pa.array(np.diff(offsets)), *map(pa.array, digests), pa.ListArray.from_arrays(ends, pa.array(mix(keys).view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "low", "high", "bands"],
                )
                row += len(group)

    return documents.select("doc_id", "text").mapInArrow(sign, SIGNATURE)


def linked(doc_ids: np.ndarray, texts: list[str], known: np.ndarray, size: int, per_cent: int) -> list[tuple[int, int]]:
    """Links that join all documents which a chain of similar pairs joins; equal values of ``known`` are joined already."""
    sets, sketch = [], []
    for group in text_groups(texts):
        hashes, offsets = shingle_sets(group, size)
        sets += [np.sort(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        sketch.append(sketches(hashes, offsets))
    registers, sizes = np.concatenate(sketch), np.fromiter(map(len, sets), np.int64, len(sets))
    labels, links = np.unique(known, return_inverse=True)[1], []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[(labels[rest] != labels[i]) & (100 * small >= per_cent * large)]
        likeness = estimate((registers[rest] == registers[i]).sum(axis=1))
        for j in rest[(likeness >= per_cent / 100 - MARGIN) | (sizes[rest] < SMALL_SET)].tolist():
            if labels[i] != labels[j]:
                at = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
                common = int((sets[i][at] == sets[j]).sum())
                if 100 * common >= per_cent * (sizes[i] + sizes[j] - common):
                    links.append((int(doc_ids[i]), int(doc_ids[j])))
                    labels[labels == labels[j]] = labels[i]
    return links


def _links_in_chunks(chunks: DataFrame, size: int, per_cent: int) -> DataFrame:
    """Verified links within each value of ``chunk``; the rows have doc_id, text and known."""

    def links(table: pa.Table) -> pa.Table:
        found = linked(table["doc_id"].to_numpy(), table["text"].to_pylist(), table["known"].to_numpy(), size, per_cent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return chunks.select("chunk", "doc_id", "text", "known").groupBy("chunk").applyInArrow(links, "a long, b long")


def _with_known(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Set ``known`` to each member's component so far."""
    of = joined.select(F.col("node").alias("doc_id"), "component")
    return members.drop("known").join(of, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component")


def _across_chunks(members: DataFrame) -> DataFrame:
    """Members of clusters with several components, dealt so that any two of different components meet in a chunk.

    Components that fill chunks get chunks of their own, and chunks of one component never meet.
    """
    contested = members.groupBy("cluster").agg(F.min("known").alias("x"), F.max("known").alias("y")).where("x != y").select("cluster")
    rows = members.join(contested, "cluster")
    sizes = rows.groupBy("cluster", "known").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("own", F.when(F.col("n") >= CHUNK_ROWS, F.col("known")))
    parts = sizes.groupBy("cluster", "own").agg(F.ceil(2 * F.sum("n") / CHUNK_ROWS).alias("deals"))
    dealt = rows.join(sizes.select("cluster", "known", "own"), ["cluster", "known"])
    dealt = dealt.join(parts, dealt["cluster"].eqNullSafe(parts["cluster"]) & dealt["own"].eqNullSafe(parts["own"])).select(
        dealt["cluster"], "doc_id", "known", dealt["own"], F.pmod(F.xxhash64("doc_id", F.lit(3)), "deals").alias("part")
    )
    dealt = written(dealt, "near-dealt")
    deals = dealt.select("cluster", "own", "part").distinct().withColumn("deal", F.xxhash64("own", "part"))
    x, y = deals.alias("x"), deals.alias("y")
    apart = F.col("x.own").isNull() | ~F.col("x.own").eqNullSafe(F.col("y.own"))
    meet = x.join(y, (F.col("x.cluster") == F.col("y.cluster")) & (F.col("x.deal") <= F.col("y.deal")) & apart)
    meet = meet.select(F.col("x.cluster").alias("cluster"), F.xxhash64("x.cluster", "x.deal", "y.deal").alias("chunk"), F.explode(F.array_distinct(F.array("x.deal", "y.deal"))).alias("deal"))
    placed = dealt.select("cluster", "doc_id", "known", F.xxhash64("own", "part").alias("deal")).join(meet, ["cluster", "deal"])
    return placed.select("chunk", "doc_id", "known").join(members.select("doc_id", "text"), "doc_id")


def near_duplicates(documents: DataFrame, size: int = 5, per_cent: int = 80) -> DataFrame:
    """Each document's group of near duplicates: doc_id, n_shingles, component_id, kept.

    ``documents`` has doc_id and text; other columns are left out. Two documents are linked when
    their sets of ``size``-word shingles have a Jaccard similarity of ``per_cent`` or more.
    ``component_id`` is the smallest doc_id that links lead to, the document's own included, and
    that document alone is ``kept``. Texts without a word, null ones too, are linked with nothing.
    Rows that repeat a doc_id should have its text; a null doc_id is in a component of its own.
    """
    signed = written(_signatures(documents, size), "near-signatures")
    same = ["n_shingles", "low", "high"]
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first")), "near-classes")
    alone = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = alone.select("doc_id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    chained = keyed.join(shared.select("key", "least"), "key").where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()

    clusters = components(written(chained, "near-candidates"))
    clusters = clusters.union(clusters.select(F.col("component").alias("node"), "component").distinct())
    sized = with_group_value(clusters, "component", "node", F.count("*"), F.sum, "n")
    placed = sized.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), F.ceil(F.col("n") / CHUNK_ROWS).alias("parts"))
    # Always by a shuffle: which documents are candidates is a table that grows with the corpus.
    texts = documents.select("doc_id", "text").join(placed.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    members = written(texts.withColumn("known", F.col("doc_id")), "near-members")

    # Large clusters are dealt twice, in two orders.
    deals = F.explode(F.when(F.col("parts") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("salt")
    dealt = members.select("*", deals).withColumn("chunk", F.xxhash64("cluster", "salt", F.pmod(F.xxhash64("doc_id", "salt"), "parts")))
    joined = components(_links_in_chunks(dealt, size, per_cent))
    large = members.where("parts > 1")
    if not large.isEmpty():
        large = written(_with_known(large, joined), "near-large")
        known = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = components(known.union(_links_in_chunks(_across_chunks(large), size, per_cent)))

    component = classes.join(joined, classes["first"] == joined["node"], "left").select(*same, F.coalesce("component", "first").alias("component"))
    out = signed.join(component, same, "left").select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
