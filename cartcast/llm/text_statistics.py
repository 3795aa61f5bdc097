"""Document-level text statistics shared by the quality rules and the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    byte_lengths,
    changes,
    flatten_bytes,
    offsets_to_parent_indices,
    mix64,
    slice_bounds,
)
from cartcast.llm.words import split_words, windows

_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))

# Maps each character count to the first bytes of the UTF-8 characters it includes.
_CHARACTER_CLASSES = {
    "word_chars": bytes(set(range(0x80)) - set(string.whitespace.encode()))
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".,;:",
}
_WORD_COUNTS = ("n_words", "n_repeat_words", "n_distinct_words", "n_doubled_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines")

COUNTS = (*_CHARACTER_CLASSES, *_WORD_COUNTS, *_LINE_COUNTS)

# Maps each ratio to (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_REPEAT_WINDOW = 3


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for each text. All counts are 0 for null or empty text.

    Characters are code points, and all non-ASCII characters count as letters. `n_repeat_words`
    counts words in trigrams that occur more than once in the text, `n_doubled_words` counts words
    equal to the previous word, and `n_dup_lines` counts non-blank lines equal to an earlier line.
    """
    counts = np.zeros((len(COUNTS), len(texts)), np.int64)
    for start, stop in slice_bounds(byte_lengths(texts)):
        chunk = texts[start:stop]
        counts[:, start:stop] = [
            *_count_characters(chunk),
            *_count_words(chunk),
            *_count_lines(chunk),
        ]
    return dict(zip(COUNTS, counts))


def text_counts_column(text: Column) -> Column:
    """Return the result of `compute_text_counts` as a struct column."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_text_counts(texts).values()), list(COUNTS)
        )

    return compute_counts(text.cast("binary"))


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    return [
        byte_counts[:, list(class_bytes)].sum(axis=1)
        for class_bytes in _CHARACTER_CLASSES.values()
    ]


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    fingerprints, offsets = split_words(texts)
    text_idx = offsets_to_parent_indices(offsets)
    # Salt the fingerprints by text so that a single sort finds the duplicates within every text.
    words = fingerprints ^ mix64(np.arange(len(texts), dtype=np.uint64))[text_idx]

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[selection], minlength=len(texts))

    lookahead = _REPEAT_WINDOW - 1
    ngram_starts = np.flatnonzero(text_idx[lookahead:] == text_idx[:-lookahead])
    ngrams = windows(words, _REPEAT_WINDOW)[ngram_starts]
    ngram_order = np.argsort(ngrams)
    duplicate_idx = np.flatnonzero(~changes(ngrams[ngram_order]))
    repeat_starts = ngram_starts[
        ngram_order[np.concatenate((duplicate_idx - 1, duplicate_idx))]
    ]
    in_repeat = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True

    word_order = np.argsort(words)
    distinct_idx = word_order[changes(words[word_order])]
    return [
        np.diff(offsets),
        count_per_text(in_repeat),
        count_per_text(distinct_idx),
        count_per_text(~changes(words)),
    ]


def _count_lines(texts: pa.Array) -> np.ndarray:
    counts = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return np.transpose(counts)
