"""Shingle sets and their SuperMinHash signatures (Ertl, 2017), for a chunk of texts at a time."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    offsets_to_segment_ids,
    derive_salt,
    sorted_distinct,
)

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = np.uint64(40)
_FRACTION_MASK = np.uint64((1 << 40) - 1)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lower-cased first. A text with fewer than ``width`` words produces a single
    shingle, and a text without words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words.starts))
        + (width - 1) * offsets_to_segment_ids(words.bounds)
    ] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    counts = np.diff(words.bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    return [
        sorted_distinct(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def compute_signatures(sets: list[np.ndarray], size: int, seed: int) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set.

    The fraction of matching slots in two signatures estimates the sets' Jaccard similarity.

    Each element permutes the slots and assigns the slot at rank ``j`` a hash value of ``j`` plus a
    random fraction; each slot keeps its minimum. An element therefore determines few slots, giving
    lower variance than independent hashes. All permutations advance one rank at a time, and a set
    stops early once its slots are full, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sets), size), _EMPTY)
    set_sizes = np.array([len(elements) for elements in sets])
    elements, set_idx = np.concatenate(sets), np.repeat(np.arange(len(sets)), set_sizes)
    permutations = row_offsets = None
    for rank in range(size):
        random_bits = mix64(elements + derive_salt(seed, rank))
        high_bits = (random_bits >> _FRACTION_BITS).view(np.int64)
        swap_idx = rank + (high_bits * (size - rank) >> 24)
        slot_idx = permutations[row_offsets + swap_idx] if rank else swap_idx
        hash_values = (random_bits & _FRACTION_MASK) + (
            np.uint64(rank) << _FRACTION_BITS
        )
        np.minimum.at(signatures.ravel(), set_idx * size + slot_idx, hash_values)

        active_idx = np.flatnonzero((signatures.max(axis=1) == _EMPTY)[set_idx])
        if not len(active_idx):
            break
        elements, set_idx, swap_idx = (
            elements[active_idx],
            set_idx[active_idx],
            swap_idx[active_idx],
        )
        if rank:
            row_offsets = row_offsets[active_idx]
        else:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(active_idx)
            )
            row_offsets = np.arange(len(active_idx)) * size
        permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key, salted to keep bands distinct."""
    keys = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for values in signatures.reshape(len(signatures), bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Elements that occur in only one set are excluded, so the diagonal does not hold the set sizes.
    """
    set_idx = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_duplicate = elements[order[1:]] == elements[order[:-1]]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared_idx = np.flatnonzero(equals_prev | equals_next)
    set_idx = set_idx[order[shared_idx]]
    columns = np.cumsum(~equals_prev[shared_idx]) - 1

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    block_width = max((1 << 21) // len(sets), 1)
    block_starts = np.flatnonzero(np.diff(columns // block_width, prepend=-1))
    for start, end in pairwise([*block_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_idx[start:end], columns[start:end] - columns[start]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
