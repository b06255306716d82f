"""Packing documents into training sequences of one length: concatenate and cut.

Pass one encodes the documents and writes their ids with a running total per
task. The totals of the tasks give every document its place in one
concatenation of the whole corpus. Pass two cuts that concatenation into
windows; a document that crosses a window's end gets one record per window.
Only the last sequence is not full, so there is no padding but there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.arrays import offsets_of
from beatline.llm.tables import LARGE_ROWS, with_global_start, written
from beatline.llm.token_files import token_blocks

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut(begin: int, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents that follow each other from place ``begin`` at every multiple of ``length``.

    Gives each piece's document (by position), its place and its end in the concatenation.
    """
    places = begin + offsets_of(counts)
    windows = np.arange(begin // length + 1, -(-places[-1] // length)) * length
    ends = np.union1d(places[1:], windows)
    starts = np.append(begin, ends[:-1])
    return np.searchsorted(places, starts, side="right") - 1, starts, ends


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: every id of every document lies in exactly one piece.

    ``documents`` has the columns doc_id and text (others are left out); a null or empty
    text has the end id alone. Rows that repeat a document are packed again.
    Columns: doc_id, start (the document's ids before the piece), length, doc_tokens,
    sequence_id, offset (the piece's place in its sequence), ids (unsigned 32-bit, lowest byte first).
    """
    blocks = written(token_blocks(documents, tokenizer, end_id), "packing-blocks", **LARGE_ROWS)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts, begin = np.array(row["doc_tokens"], dtype=np.int64), row["begin"]
                document, starts, ends = cut(begin, counts, length)
                first = begin + offsets_of(counts)[:-1]
                bounds = pa.py_buffer((4 * (np.append(starts, ends[-1]) - begin)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()).take(pa.array(document)),
                        pa.array(starts - first[document]),
                        pa.array(ends - starts),
                        pa.array(counts[document]),
                        pa.array(starts // length),
                        pa.array(starts % length),
                        pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(row["ids"])]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    placed = with_global_start(blocks, F.col("part_start") + F.col("n_tokens"), "begin")
    return placed.select("begin", "doc_ids", "doc_tokens", "ids").mapInArrow(pieces, PIECES)
