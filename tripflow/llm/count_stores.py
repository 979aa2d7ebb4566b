"""Compact count stores for 64-bit keys.

A store serializes each shard to bytes and reads counts from either one shard or all shards
concatenated. Keys are range-partitioned, so sorted keys are also sorted by shard. Reads have two
steps that may run on different machines: ``probe`` looks up compact codes, and ``decode`` converts
them to counts.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripflow.llm.hashing import mix

_LOW_BITS = np.uint64(0xFFFFFFFF)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


class PackedShards(NamedTuple):
    """Serialized shards concatenated in ``data``, with their boundaries in ``offsets``."""

    offsets: np.ndarray
    data: np.ndarray


def look_up(known: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up ``keys`` in the sorted ``known`` array, returning their values or 0 if missing."""
    if not len(known):
        return np.zeros(len(keys), values.dtype)
    positions = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[positions] == keys, values[positions], 0)


@dataclass(frozen=True)
class ExactCounts:
    """Exact counts stored as sorted 16-byte (key, count) pairs.

    Pairs are big-endian, so keys can be searched as raw bytes at any alignment without copying.
    """

    key_type = code_type = np.uint64

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        return np.column_stack([keys, counts.astype(np.uint64)]).astype(">u8").tobytes()

    def read(self, packed: PackedShards, keys: np.ndarray) -> np.ndarray:
        return self.decode(self.probe(packed, keys))

    def probe(self, packed: PackedShards, keys: np.ndarray) -> np.ndarray:
        pairs = packed.data[packed.offsets[0] : packed.offsets[-1]].view("S8")
        counts = look_up(
            pairs[0::2], pairs[1::2].view(">u8"), keys.astype(">u8").view("S8")
        )
        return counts.astype(self.code_type)

    def decode(self, counts: np.ndarray) -> np.ndarray:
        return counts.astype(float)


@dataclass(frozen=True)
class LogFrequencyBloomFilter:
    """A Bloom filter that stores log-quantized counts (Talbot and Osborne, 2007).

    A key with a count of at least ``base`` ** q is inserted as (key, 0) through (key, q). Lookups
    probe these levels in order until one is missing. There are no false negatives, and each extra
    level has a false positive probability of 2 ** -``hashes``. Most n-grams occur once, so they
    take about 1.44 * ``hashes`` bits each.
    """

    base: float = 2.0
    hashes: int = 4
    # Within a shard, 32-bit key collisions are far rarer than the filter's false positives.
    key_type = np.uint32

    def __post_init__(self) -> None:
        if self.base <= 1 or self.hashes < 1:
            raise ValueError(
                "the base must exceed 1, and there must be a hash function"
            )

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(len(self._least_counts()))

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        levels = np.searchsorted(self._least_counts(), counts, side="right")
        n_bytes = max(8, math.ceil(levels.sum() * self.hashes / math.log(2) / 8))
        bits = np.zeros(8 * n_bytes, bool)
        keys = keys.astype(np.uint64)
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            for bit_pos in self._places(keys, level, np.uint64(len(bits))):
                bits[bit_pos] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def read(self, packed: PackedShards, keys: np.ndarray) -> np.ndarray:
        return self.decode(self.probe(packed, keys))

    def probe(self, packed: PackedShards, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels present in the filter for each key."""
        shards = assign_shards(keys, len(packed.offsets) - 1)
        starts = packed.offsets[shards]
        n_bits = (8 * (packed.offsets[shards + 1] - starts)).view(np.uint64)
        min_counts = self._least_counts()
        levels = np.zeros(len(keys), self.code_type)
        active = np.flatnonzero(n_bits)
        for level in range(len(min_counts) - 1):
            if not len(active):
                break
            present = np.ones(len(active), np.uint8)
            offsets = starts[active]
            for bit_pos in self._places(
                keys[active] & _LOW_BITS, level, n_bits[active]
            ):
                present &= packed.data[offsets + (bit_pos >> 3)] >> (
                    bit_pos.astype(np.uint8) & 7
                )
            active = active[present.view(bool)]
            levels[active] = level + 1
        return levels

    def decode(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's minimum and maximum count."""
        min_counts = self._least_counts()
        return np.append(0.0, np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)))[levels]

    def _least_counts(self) -> np.ndarray:
        """Return the minimum count for each level."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**62, self.base))))

    def _places(self, keys: np.ndarray, level: int, n_bits: np.ndarray):
        """Yield the bit positions of the (key, level) entries, one array per hash function."""
        hashed = mix(keys | np.uint64(level << 32))
        step = hashed << 32 | hashed >> 32
        for _ in range(self.hashes):
            yield ((hashed >> 32) * n_bits >> 32).view(np.int64)
            hashed += step


CountStore = ExactCounts | LogFrequencyBloomFilter
