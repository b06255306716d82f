"""Range asymmetric numeral system (rANS) for token ids with one static frequency table.

A block of ids is coded by many interleaved states, one per lane, so that a
numpy operation codes one id in every lane. Every ``SEGMENT_ROWS`` rows the
states are kept as a checkpoint, with the words written since and their
checksum; each such segment decodes by itself.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 4096
SEGMENT_ROWS = 64
#: Frequencies are scaled to this many bits; more ids than 2^20 need a larger value.
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)


class FrequencyTable:
    """Shares of a range of 2^20 slots for all ids that occur, in proportion to their counts, at least one each."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        slots = 1 << SCALE_BITS
        if len(ids) > slots:
            raise ValueError(f"{len(ids)} different ids do not fit a frequency table of {slots} slots")
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        shares = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * (slots - len(ids)))).astype(np.int64)
        if len(ids):
            shares[np.argmax(shares)] += slots - shares.sum()
        self.frequency = shares.astype(np.uint64)
        self.start = (np.cumsum(shares) - shares).astype(np.uint64)
        self.symbol_of_slot = np.repeat(np.arange(len(ids), dtype=np.uint32), shares)
        self.symbol_of_id = np.zeros(int(self.ids.max()) + 1 if len(ids) else 0, dtype=np.uint32)
        self.symbol_of_id[self.ids] = np.arange(len(ids), dtype=np.uint32)


@dataclass
class Segment:
    """Ids that decode by themselves: their number, the states to start from, the coded words, and a checksum of both."""

    n_ids: int
    states: bytes
    words: bytes
    crc32: int


def checksum(states: bytes, words: bytes) -> int:
    return zlib.crc32(words, zlib.crc32(states))


def encode(ids: np.ndarray, table: FrequencyTable) -> list[Segment]:
    """Code a block of ids; the segments come in the order of the ids."""
    symbols = table.symbol_of_id[ids]
    lanes = min(LANES, max(1, len(ids) // 64))
    states = np.full(lanes, LOWEST, dtype=np.uint64)
    room, scale = np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
    frequencies, starts = table.frequency[symbols], table.start[symbols]
    segments, words = [], []
    rows = -(-len(ids) // lanes)
    for row in range(rows - 1, -1, -1):
        frequency = frequencies[row * lanes : (row + 1) * lanes]
        x = states[: len(frequency)]
        full = x >= frequency << room
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x[full] >>= np.uint64(32)
        quotient = x // frequency
        x += starts[row * lanes : (row + 1) * lanes] + quotient * ((np.uint64(1) << scale) - frequency)
        if row % SEGMENT_ROWS == 0:
            kept, coded = states.tobytes(), np.concatenate(words[::-1]).tobytes()
            size = min(len(ids), (row + SEGMENT_ROWS) * lanes) - row * lanes
            segments.append(Segment(size, kept, coded, checksum(kept, coded)))
            words = []
    return segments[::-1]


def decode(segment: Segment, table: FrequencyTable) -> np.ndarray:
    """The ids of one segment; raises an error when its bytes are not those that were written."""
    if checksum(segment.states, segment.words) != segment.crc32:
        raise ValueError("a segment of token ids fails its checksum")
    states = np.frombuffer(segment.states, dtype=np.uint64).copy()
    words = np.frombuffer(segment.words, dtype=np.uint32)
    symbols = np.empty(segment.n_ids, dtype=np.uint32)
    lanes, slots, scale, at = len(states), np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), 0
    for first in range(0, segment.n_ids, lanes):
        x = states[: min(lanes, segment.n_ids - first)]
        slot = x & slots
        here = table.symbol_of_slot[slot.astype(np.int64)]
        symbols[first : first + lanes] = here
        x[:] = table.frequency[here] * (x >> scale) + slot - table.start[here]
        low = np.flatnonzero(x < LOWEST)
        x[low] = (x[low] << np.uint64(32)) | words[at : at + len(low)]
        at += len(low)
    return table.ids[symbols]
