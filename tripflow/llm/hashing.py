"""Hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 4096
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def run_start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs starts when they are laid end to end."""
    return np.cumsum(sizes) - sizes


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of some runs laid end to end."""
    return np.arange(sizes.sum()) - np.repeat(run_start_offsets(sizes), sizes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of about ``block_bytes`` of ``text``, to bound a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            stop = min(
                np.searchsorted(ends, ends[start] + block_bytes), start + BLOCK_ROWS
            )
            yield batch.slice(start, stop - start)
            start = stop


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, text after text, and the number of words in each text.

    Words are separated by ASCII white space. The texts must not be null.
    """
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(pieces.flatten().cast(pa.binary()))
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
    hashes = pd.util.hash_array(distinct, categorize=False)
    return hashes[codes[is_word]], np.bincount(owners, minlength=len(texts))
