"""Counting quotient filters: compact counters of whole numbers that lose nothing.

A key is one 64-bit word or several. An invertible permutation spreads the first
word evenly over all values. Its high bits choose a *range*, the next ones are the
key's quotient, and the remaining bits with the other words are its remainder. A
filter holds the keys of one range in order: how many there are of each quotient,
and each one's remainder and count. As the remainder is kept in full and the
permutation can be undone, keys are never taken for one another. Filters of one
range merge like sorted lists.
"""

from __future__ import annotations

import struct

import numpy as np

from beatline.llm.arrays import mix

_FACTORS = (0x94D049BB133111EB, 0xBF58476D1CE4E5B9)
_SHIFTS = (31, 27, 30)
#: Number of keys, words in a key, bits of a quotient, and bytes of each run length and count.
_HEAD = struct.Struct("<IBBBB")


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turns into these."""
    x = values.copy()
    for shift, factor in zip(_SHIFTS, (*_FACTORS, 1)):
        # Each step gives ``shift`` more of the high bits, until the whole shift is undone.
        y = x.copy()
        for _ in range(64 // shift):
            y = x ^ (y >> np.uint64(shift))
        x = y * np.uint64(pow(factor, -1, 2**64))
    return x


def _salt(rest: np.ndarray) -> np.ndarray:
    """One number for the other words of each key; 0 when there are none."""
    salt = np.zeros(len(rest), dtype=np.uint64)
    for column in rest.T:
        salt = mix(salt + column + np.uint64(1))
    return salt


def permute(keys: np.ndarray) -> np.ndarray:
    """The keys, one in each row, with their first words spread evenly."""
    return np.column_stack([mix(keys[:, 0] ^ _salt(keys[:, 1:])), keys[:, 1:]])


def restore(permuted: np.ndarray) -> np.ndarray:
    """The keys that ``permute`` turns into these."""
    return np.column_stack([unmix(permuted[:, 0]) ^ _salt(permuted[:, 1:]), permuted[:, 1:]])


def count(permuted: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct permuted keys in order, and how often each occurs or the sum of its ``counts``."""
    order = np.argsort(permuted[:, 0], kind="stable") if permuted.shape[1] == 1 else np.lexsort(permuted.T[::-1])
    ordered = permuted[order]
    first = np.ones(len(ordered), dtype=bool)
    first[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    starts = np.flatnonzero(first)
    if counts is None:
        return ordered[starts], np.diff(np.append(starts, len(ordered)))
    return ordered[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def ranges_of(permuted: np.ndarray, range_bits: int) -> np.ndarray:
    return (permuted[:, 0] >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(permuted), np.int64)


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def pack(permuted: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """A filter of distinct, ordered keys of one range (one at least), as bytes."""
    n, words = permuted.shape
    quotient_bits = min(n.bit_length(), 56 - range_bits)
    left = 64 - range_bits - quotient_bits
    inside = permuted[:, 0] & np.uint64(2 ** (64 - range_bits) - 1)
    runs = _smallest(np.bincount((inside >> np.uint64(left)).astype(np.int64), minlength=2**quotient_bits))
    width = -(-left // 8)
    remainders = (inside & np.uint64(2**left - 1)).astype("<u8").view(np.uint8).reshape(n, 8)[:, :width]
    counts = _smallest(counts)
    head = _HEAD.pack(n, words, quotient_bits, runs.itemsize, counts.itemsize)
    return head + b"".join(x.tobytes() for x in (runs, remainders, counts, permuted[:, 1:].astype("<u8")))


def unpack(data: bytes, number: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts of the filter of range ``number``."""
    n, words, quotient_bits, run_size, count_size = _HEAD.unpack_from(data)
    left = 64 - range_bits - quotient_bits
    at = _HEAD.size
    runs = np.frombuffer(data, f"<u{run_size}", 2**quotient_bits, at)
    at += runs.nbytes
    width = -(-left // 8)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    at += n * width
    counts = np.frombuffer(data, f"<u{count_size}", n, at)
    at += counts.nbytes
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    first = remainders.view("<u8").ravel() | (quotients << np.uint64(left))
    if range_bits:
        first |= np.uint64(number << (64 - range_bits))
    return np.column_stack([first, np.frombuffer(data, "<u8", n * (words - 1), at).reshape(n, words - 1)]), counts.astype(np.int64)


def merge(filters: list[bytes], number: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys in any of the filters of one range, and the sums of their counts."""
    keys, counts = map(np.concatenate, zip(*(unpack(data, number, range_bits) for data in filters)))
    return count(keys, counts)
