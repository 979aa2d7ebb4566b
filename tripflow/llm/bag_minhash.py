"""Batched BagMinHash signatures for bags (multisets) of word shingles (Ertl, 2018).

An element of weight w covers weight levels 1 to w. Each level has a rate-1 Poisson process seeded
by the element. Each point is assigned to a random signature slot, and each slot keeps its earliest
point. Two bags match in a slot exactly when that point belongs to a level that both cover, which
happens with probability equal to their weighted Jaccard similarity.

Instead of iterating over levels, a range of levels is treated as one process with the summed rate
and is bisected only while its next point is early enough to change the signature. A weight of a
million therefore costs little more than a weight of one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.hashing import (
    GOLDEN_RATIO_64,
    mix,
    positions_within_runs,
    run_start_offsets,
    hash_words,
)

# Pack the text index and element hash into 64 bits so that a single sort groups by both.
_ELEMENT_BITS = 52
_SLOT_BITS = 24


class Bags(NamedTuple):
    """A batch of ``count`` bags, stored as parallel arrays ordered by bag.

    ``elements`` holds each bag's distinct elements, ``owners`` their bag indexes and ``weights``
    their occurrence counts.
    """

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def occurrences(self) -> pa.ListArray:
        """Expand each bag into a set of per-occurrence IDs, so set overlap equals bag overlap."""
        occurrence_indexes = positions_within_runs(self.weights).astype(np.uint64)
        ids = (
            np.repeat(self.elements, self.weights)
            + occurrence_indexes * GOLDEN_RATIO_64
        )
        sizes = np.bincount(self.owners, self.weights, self.count).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), ids.view(np.int64)
        )


def shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count the lowercased word shingles of each text. Short texts are padded to one shingle."""
    word_hashes, n_words = hash_words(pc.utf8_lower(texts))
    lengths = np.maximum(n_words, shingle_size)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), lengths - n_words), 0)
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[offset:]
    n_shingles = lengths - shingle_size + 1
    shingles = mix(
        hashes[
            np.repeat(run_start_offsets(lengths), n_shingles)
            + positions_within_runs(n_shingles)
        ]
    )
    bag_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    keys, weights = np.unique(
        bag_ids << _ELEMENT_BITS | shingles >> (64 - _ELEMENT_BITS), return_counts=True
    )
    elements = keys & ((1 << _ELEMENT_BITS) - 1)
    return Bags(len(texts), (keys >> _ELEMENT_BITS).view(np.int64), elements, weights)


class _PoissonPoints(NamedTuple):
    """One point per Poisson process. The random ``mark`` selects a slot and seeds the next point."""

    owner: np.ndarray
    mark: np.ndarray
    time: np.ndarray


class _WeightRanges(NamedTuple):
    """Poisson points for ranges of ``width`` levels; the element covers the first ``owned``."""

    owner: np.ndarray
    mark: np.ndarray
    time: np.ndarray
    width: np.ndarray
    owned: np.ndarray

    def points(self, mask: np.ndarray) -> _PoissonPoints:
        return _filter_rows(_PoissonPoints(self.owner, self.mark, self.time), mask)


def _filter_rows(columns, mask: np.ndarray):
    row_indexes = np.flatnonzero(mask)
    return type(columns)(*(column[row_indexes] for column in columns))


def _concat_rows(first, second):
    return type(first)(*map(np.concatenate, zip(first, second)))


def _exponential_waiting_times(marks: np.ndarray) -> np.ndarray:
    """Derive rate-1 exponential waiting times from the mark bits not used for slot selection."""
    return -np.log(
        ((marks >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


def _init_upper_ranges(bags: Bags) -> _WeightRanges:
    """Generate the first point of each range (1, 2], (2, 4], (4, 8], ... that a weight reaches."""
    repeated_rows = np.flatnonzero(bags.weights > 1)
    n_ranges = np.frexp(bags.weights[repeated_rows] - 1)[1]
    rows = np.repeat(repeated_rows, n_ranges)
    width = 1 << positions_within_runs(n_ranges)
    marks = mix(bags.elements[rows] ^ mix(width.view(np.uint64)))
    n_covered = bags.weights[rows] - width
    return _WeightRanges(
        bags.owners[rows],
        marks,
        _exponential_waiting_times(marks) / width,
        width,
        n_covered,
    )


def _bisect_ranges(ranges: _WeightRanges) -> _WeightRanges:
    """Assign each point to a random half of its range and restart the other half at that time."""
    half = ranges.width // 2
    random_bits = mix(ranges.mark ^ mix(half.view(np.uint64)))
    offset = half * (random_bits & 1).view(np.int64)
    marks = mix(random_bits)
    selected = ranges._replace(width=half, owned=ranges.owned - offset)
    sibling = _WeightRanges(
        ranges.owner,
        marks,
        ranges.time + _exponential_waiting_times(marks) / half,
        half,
        ranges.owned - half + offset,
    )
    children = _concat_rows(selected, sibling)
    return _filter_rows(children, children.owned > 0)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` unsigned integers for each bag."""
    min_times = np.full(bags.count * n_slots, np.inf)
    signatures = np.zeros(bags.count * n_slots, np.uint64)
    cutoffs = np.full(bags.count, np.inf)

    def update_signatures(points: _PoissonPoints) -> None:
        slot = (points.mark & ((1 << _SLOT_BITS) - 1)).view(
            np.int64
        ) * n_slots >> _SLOT_BITS
        flat_indexes = points.owner * n_slots + slot
        is_earlier = points.time < min_times[flat_indexes]
        points = _filter_rows(points, is_earlier)
        flat_indexes = flat_indexes[is_earlier]
        np.minimum.at(min_times, flat_indexes, points.time)
        is_min = min_times[flat_indexes] == points.time
        signatures[flat_indexes[is_min]] = points.mark[is_min]
        updated_bags = np.flatnonzero(np.bincount(points.owner))
        cutoffs[updated_bags] = min_times.reshape(-1, n_slots)[updated_bags].max(axis=1)

    first_marks = mix(bags.elements)
    levels = _PoissonPoints(
        bags.owners, first_marks, _exponential_waiting_times(first_marks)
    )
    ranges = _init_upper_ranges(bags)
    while len(levels.owner) or len(ranges.owner):
        if len(ranges.owner):
            update_signatures(ranges.points(ranges.owned >= ranges.width))
            levels = _concat_rows(levels, ranges.points(ranges.width == 1))
            ranges = _filter_rows(
                ranges, (ranges.width > 1) & (ranges.time <= cutoffs[ranges.owner])
            )
            ranges = _bisect_ranges(ranges)
        update_signatures(levels)
        levels = _filter_rows(levels, levels.time < cutoffs[levels.owner])
        next_marks = mix(levels.mark)
        levels = _PoissonPoints(
            levels.owner,
            next_marks,
            levels.time + _exponential_waiting_times(next_marks),
        )
    return signatures.reshape(bags.count, n_slots)


def compute_band_keys(bags: Bags, n_bands: int, rows_per_band: int) -> pa.ListArray:
    """Compute a 64-bit key for each LSH band of each bag's signature."""
    bands = compute_signatures(bags, n_bands * rows_per_band).reshape(-1, rows_per_band)
    keys = np.bitwise_xor.reduce(bands, axis=1)
    return pa.ListArray.from_arrays(
        np.arange(bags.count + 1) * n_bands, keys.view(np.int64)
    )
