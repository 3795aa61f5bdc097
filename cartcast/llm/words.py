"""Split a batch of texts into words and hash each word to a 64-bit fingerprint.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cartcast.llm.batches import HASH_MULTIPLIER, sliding_uint64, flatten_bytes, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words up to this size use a vectorized hash, eight bytes per step. Longer words are hashed
# individually.
_SHORT_WORD_BYTES = 48


class WordFingerprints(NamedTuple):
    """Word hashes for a batch. Text `i` maps to `fingerprints[offsets[i]:offsets[i + 1]]`."""

    fingerprints: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, lower_case: bool = False) -> WordFingerprints:
    """Split texts on whitespace and fingerprint each word.

    Null texts produce no words. `lower_case` applies to ASCII letters only.
    """
    data, offsets = flatten_bytes(texts)
    if lower_case:
        data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32))
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) >= 5)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return WordFingerprints(
        _hash_words(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    byte_windows = sliding_uint64(data)
    hashes = mix64(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            byte_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    hashes += lengths.view(np.uint64) * HASH_MULTIPLIER
    return hashes


def windows(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word n-gram starting at each word, truncated at the end of the array."""
    ngram_hashes = fingerprints.copy()
    for step in range(1, width):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes[:-step] += fingerprints[step:]
    return ngram_hashes
