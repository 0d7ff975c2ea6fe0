"""A table of bits that marks hash values, small enough for every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 29
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashFilter:
    """Says of a 64-bit hash whether it was marked; of a few others it says so too."""

    bits: int
    table: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def hash_filter(rows: DataFrame, column: str, max_bits: int = MAX_BITS) -> HashFilter:
    """A filter with the hash in ``column`` (long) of every row marked.

    It has at least 16 bits for each row, but never more than ``2 ** max_bits``;
    beyond that, more values that were never marked pass.
    """
    bits = min(max_bits, max(16, (16 * rows.count()).bit_length()))
    slots = rows.select(F.shiftrightunsigned(column, 64 - bits).alias("slot"))
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return HashFilter(bits, table)


def sequence_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes, which are given column by column."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total + part) * _BASE
        total ^= total >> np.uint64(29)
    return total


def hashes_in_row(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from every position on."""
    count = len(hashes) - n + 1
    return sequence_hashes([hashes[i:count + i] for i in range(n)])
