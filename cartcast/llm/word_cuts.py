"""Cutting texts into words that a SentencePiece model encodes independently of each other.

The shorter the words, the fewer distinct ones a corpus has, and the less there is to segment.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.batches import (
    byte_lengths,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
)
from cartcast.llm.piece_lattice import MAX_WORD_CHARS
from cartcast.llm.piece_model import SPACE_MARK, PieceModel

_NO_MERGE_RANK = np.iinfo(np.uint16).max
_GRAM_BITS = 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class WordSplitter:
    """Splits text between bytes that are not adjacent in any vocabulary piece.

    For BPE, it also splits next to a guaranteed merge (one that outranks all overlapping merges)
    if no piece extends that merge across the boundary.
    """

    def __init__(self, model: PieceModel) -> None:
        self._lead = " " * model.leading_space
        ranks = model.ranks()
        data, offsets = flatten_bytes(pa.array(list(ranks)))
        sizes = np.diff(offsets)
        windows = _sliding_uint32(data)
        ranks = np.minimum(1 + np.array([*ranks.values()]), _NO_MERGE_RANK - 1).astype(
            np.uint16
        )

        def get_ngram_starts(size: int) -> np.ndarray:
            return concat_ranges(offsets[:-1], np.maximum(sizes - size + 1, 0))

        # Indexed by byte pair: the best rank of any piece containing it, and the pair's own rank.
        self._best_across = np.full(1 << 16, _NO_MERGE_RANK, np.uint16)
        self._own_rank = self._best_across.copy()
        np.minimum.at(
            self._best_across,
            windows[get_ngram_starts(2)] >> 16,
            ranks.repeat(sizes - 1),
        )
        # Never split inside a multi-byte UTF-8 character.
        self._best_across.reshape(256, 256)[0x80:, 0x80:0xC0] = 0
        if model.is_bpe:
            is_merge = (sizes == 2) & (data[offsets[:-1]] < 0x80)
            self._own_rank[windows[offsets[:-1][is_merge]] >> 16] = ranks[is_merge]
        # Hash collisions in this filter are safe: a false positive only skips a split.
        self._in_a_piece = np.zeros(1 << _GRAM_BITS, bool)
        for size in (3, 4):
            self._in_a_piece[_hash_ngrams(windows, get_ngram_starts(size), size)] = True

    def __call__(self, texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
        """Return all words in order, and the offsets at which each text's words start."""
        words, counts = [], []
        for start, stop in slice_bounds(byte_lengths(texts)):
            data, offsets = flatten_bytes(self._normalised(texts[start:stop]))
            boundaries = _split_long_words(self._safe_cuts(data, offsets), data)
            words.append(unflatten_bytes(data, boundaries).view(pa.string()))
            counts.append(np.diff(np.searchsorted(boundaries, offsets)))
        return pa.chunked_array(words), lengths_to_offsets(np.concatenate(counts))

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Coerce to valid UTF-8, replace `SPACE_MARK` with a space and add any leading space."""
        try:
            texts = texts.fill_null(b"").cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(
                [(raw or b"").decode(errors="replace") for raw in texts.to_pylist()]
            )
        if pc.any(pc.match_substring_regex(texts, SPACE_MARK)).as_py():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", self._lead)
        return pc.binary_join_element_wise(prefix, texts, "")

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        windows = _sliding_uint32(data)
        pairs = (windows[:-1] >> 16).astype(np.int64)
        best_ranks, pair_ranks = np.empty((2, len(data) + 1), np.uint16)
        for table, ranks in (
            (self._best_across, best_ranks),
            (self._own_rank, pair_ranks),
        ):
            table.take(pairs, out=ranks[1:-1], mode="clip")
            ranks[offsets] = _NO_MERGE_RANK
        is_boundary = best_ranks == _NO_MERGE_RANK

        guaranteed_merges = 1 + np.flatnonzero(
            pair_ranks[1:-1] < np.minimum(best_ranks[:-2], best_ranks[2:])
        )
        adjacent_merges = guaranteed_merges[
            np.flatnonzero(np.diff(guaranteed_merges) == 2)
        ]
        # Any piece spanning the boundary must contain the `size`-byte n-gram at `start`.
        for boundary, start, size in (
            (guaranteed_merges - 1, guaranteed_merges - 2, 3),
            (guaranteed_merges + 1, guaranteed_merges - 1, 3),
            (adjacent_merges + 1, adjacent_merges - 1, 4),
        ):
            is_boundary[boundary] |= ~self._in_a_piece.take(
                _hash_ngrams(windows, start, size)
            )
        return np.flatnonzero(is_boundary)


def _sliding_uint32(data: np.ndarray) -> np.ndarray:
    """Return the four-byte window at each position as a big-endian integer, with zero padding."""
    padded = np.concatenate((data, np.zeros(4, np.uint8)))
    return np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)


def _hash_ngrams(windows: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    ngrams = windows.take(starts) >> np.uint32(32 - 8 * size)
    return ngrams * _GOLDEN_RATIO >> np.uint32(32 - _GRAM_BITS)


def _split_long_words(boundaries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Split long words at character boundaries, since segmentation is quadratic in word length."""
    forced_splits = []
    for word_idx in np.flatnonzero(np.diff(boundaries) > MAX_WORD_CHARS):
        pos = boundaries[word_idx] + MAX_WORD_CHARS
        while pos < boundaries[word_idx + 1]:
            while data[pos] & 0xC0 == 0x80:
                pos -= 1
            forced_splits.append(pos)
            pos += MAX_WORD_CHARS
    return (
        np.sort(np.append(boundaries, forced_splits)) if forced_splits else boundaries
    )
