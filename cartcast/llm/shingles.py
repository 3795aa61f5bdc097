"""Build, sketch and compare sets of word shingles within a single task."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cartcast.llm.batches import (
    HASH_MULTIPLIER,
    changes,
    group_bounds,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from cartcast.llm.words import split_words, windows

SHINGLE_WORDS = 5
SLOTS_PER_BAND = 5

_EMPTY_SLOT = np.uint64(2**64 - 1)
_SHINGLES_PER_PRODUCT = 1024


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit fingerprints, ignoring ASCII case.

    A text with fewer than five words has a single shingle; a text with no words has none.
    """
    fingerprints, offsets = split_words(texts, lower_case=True)
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next.
    padded_offsets = lengths_to_offsets(n_words + SHINGLE_WORDS)
    words = np.zeros(padded_offsets[-1], np.uint64)
    words[concat_ranges(padded_offsets[:-1], n_words)] = fingerprints
    shingles = windows(words, SHINGLE_WORDS)
    counts = np.maximum(n_words - SHINGLE_WORDS + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n])
        for start, n in zip(padded_offsets.tolist(), counts.tolist())
    )
    return [values[changes(values)] for values in sorted_shingles]


def superminhash(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature for each set (Ertl, 2017).

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element assigns the ranks 0, 1, 2, ... to the slots using its own random permutation, and
    each slot keeps the minimum of rank plus a random fraction. An element uses each rank only once,
    so it cannot dominate many slots by chance, which reduces the variance. Once all of a set's
    slots are filled, higher ranks cannot change them, so a large set needs one draw per element.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    rng_state = np.concatenate(sets)
    set_idx = offsets_to_parent_indices(
        lengths_to_offsets([len(values) for values in sets])
    )
    for rank in range(n_slots):
        rng_state += HASH_MULTIPLIER
        random_bits = mix64(rng_state)
        swap_idx = rank + (
            (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * (n_slots - rank) >> 24
        )
        slot = permutations[row, swap_idx] if rank else swap_idx
        value = np.uint64(rank << 40) | random_bits >> np.uint64(24)
        np.minimum.at(signatures.ravel(), set_idx * n_slots + slot, value)

        active = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_idx])
        if not len(active):
            break
        rng_state = rng_state[active]
        set_idx = set_idx[active]
        swap_idx = swap_idx[active]
        if rank:
            row = row[active]
        else:
            row = np.arange(len(active))
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), (len(row), 1)
            )
        permutations[row, swap_idx] = permutations[row, rank]
    return signatures


def compute_num_bands(threshold: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to meet `false_negative_rate` at the threshold."""
    band_miss_prob = 1 - threshold**SLOTS_PER_BAND
    return (
        math.ceil(math.log(false_negative_rate) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def compute_band_keys(sets: list[np.ndarray], n_bands: int) -> np.ndarray:
    """Return an LSH key per set and band. Keys match when all slots in the band match."""
    signatures = superminhash(sets, n_bands * SLOTS_PER_BAND).reshape(
        len(sets), SLOTS_PER_BAND, n_bands
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * HASH_MULTIPLIER
    for slot in range(SLOTS_PER_BAND):
        keys = mix64(keys ^ signatures[:, slot])
    return keys.view(np.int64)


def find_similar_pairs(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the (left, right) indices of set pairs with exact Jaccard similarity >= threshold."""
    sizes = np.array([len(values) for values in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row = offsets_to_parent_indices(lengths_to_offsets(sizes))[order[is_shared]]
    chunk, column = np.divmod(np.cumsum(is_first[is_shared]) - 1, _SHINGLES_PER_PRODUCT)

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start, stop in group_bounds(chunk):
        membership = np.zeros((len(sets), column[stop - 1] + 1), np.float32)
        membership[row[start:stop], column[start:stop]] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    is_similar = (intersection > 0) & (
        threshold.denominator * intersection >= threshold.numerator * union
    )
    return np.array(np.nonzero(np.triu(is_similar, 1)))
