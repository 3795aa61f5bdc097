"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at boundaries that no piece can span, and `piece_lattice` segments each
distinct word in the corpus once. Token ids for the most frequent words, which are also the hot
keys, are broadcast. Token ids for all other words are joined back to their documents.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.sql import columns
from cartcast.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
)
from cartcast.llm.piece_lattice import segment_words
from cartcast.llm.piece_model import PieceModel
from cartcast.llm.staging import (
    PassthroughColumns,
    join_large_lookup,
    compress_texts,
    materialize,
    decompress_texts,
)
from cartcast.llm.word_cuts import WordSplitter
from cartcast.schemas import to_ddl
from cartcast.session import get_parallelism

# Each broadcast word has at most 32 bytes and therefore at most 32 ids: under 50 MB in total.
FREQUENT_WORDS = 250_000
_FREQUENT_WORD_BYTES = 32

_WORDS_PER_TASK = 30_000

# Counting uses little memory per word, and larger batches pre-aggregate into fewer rows.
_COUNTED_BYTES = 4 << 20

_WordEncoder = Callable[[pa.Array], pa.Array]


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    keep_order: bool = False,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), replacing `text` with `token_ids`. Other columns pass through.

    `verify` decodes the ids and adds a `round_trips` column indicating whether the result matches
    the text. `keep_order` preserves the row order of a stored table at the cost of a shuffle.

    The ids match SentencePiece's, without BOS or EOS tokens. The only exception is a run of over
    1,024 bytes with no split point: it is split anyway, which may add a token there but still
    decodes exactly. As in SentencePiece, U+2581 is treated as a space and invalid UTF-8 as U+FFFD.

    Null text returns null and empty text returns an empty list. Each input row produces one output
    row, including duplicates and rows with a null id, and empty input returns no rows. Input
    columns with the same names as the new ones are replaced. Ties between unigram segmentations
    are broken in favour of lower ids.
    """
    added_columns = {"token_ids": "array<int>"} | (
        {"round_trips": "boolean"} if verify else {}
    )
    passthrough = PassthroughColumns(docs, without=("text", *added_columns))
    # Key collisions are harmless: colliding documents just share their rare-word lookup entries.
    internal_columns = columns(key="xxhash64(doc_id, text)", text="binary(text)")
    df = docs.select(*internal_columns, *passthrough.renamed())
    splitter = WordSplitter(model)

    encodings = _encode_distinct_words(df, model, splitter)
    frequent_encodings = _broadcast_frequent_words(encodings, frequent_words)
    list_rare_words = partial(
        _list_rare_words, cut=splitter, frequent=frequent_encodings
    )
    rare_words = df.select("key", "text").mapInArrow(
        list_rare_words, "key bigint, word string"
    )
    rare_words = materialize(rare_words.distinct(), "rare-words")
    rare_encodings = (
        join_large_lookup(rare_words, encodings.drop("n"), "word", ["key"])
        .repartition("key")
        .groupBy("key")
        .agg(*columns(rare="collect_list((word, ids))"))
    )
    rare_encodings = materialize(
        rare_encodings, "rare-spellings", replacing=[rare_words, encodings]
    )

    decoder = _make_word_encoder(model) if verify else None
    assemble_ids = partial(
        _assemble_token_ids, cut=splitter, frequent=frequent_encodings, spell=decoder
    )
    df = df.withColumn("size", F.expr("coalesce(length(text), 0)"))
    df = df.withColumns(
        {"text": compress_texts("text"), "place": F.monotonically_increasing_id()}
    )
    df = join_large_lookup(
        df,
        rare_encodings,
        "key",
        ["place"] if keep_order else passthrough.names,
        "left",
    )
    schema = f"{df.select(*passthrough.names).schema.toDDL()}, {to_ddl(added_columns)}"
    encoded_df = (df.orderBy("place") if keep_order else df).mapInArrow(
        assemble_ids, schema
    )
    return encoded_df.select(*passthrough.restored(), *added_columns)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode each list of token ids to text. Null lists return null.

    Control ids are dropped, unknown and null ids become " ⁇ ", and invalid UTF-8 becomes U+FFFD.
    """
    return F.make_valid_utf8(
        F.arrow_udf(_make_word_encoder(model), "binary")(token_ids).cast("string")
    )


def _make_word_encoder(model: PieceModel) -> _WordEncoder:
    surfaces = model.surfaces()
    leading_space = model.leading_space
    unknown_id = len(surfaces) - 1

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [pa.array([], pa.binary())]
        for start, stop in slice_bounds(lengths):
            ids = id_lists[start:stop].flatten().fill_null(unknown_id).to_numpy()
            ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            data, offsets = flatten_bytes(surfaces.take(ids))
            chunks.append(
                unflatten_bytes(data, offsets[lengths_to_offsets(lengths[start:stop])])
            )
        texts = pc.if_else(id_lists.is_valid(), pa.concat_arrays(chunks), None)
        has_dummy_prefix = pc.and_(pc.starts_with(texts, " "), leading_space)
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    return decode_ids


def _encode_distinct_words(
    df: DataFrame, model: PieceModel, cut: WordSplitter
) -> DataFrame:
    """Return (word, n, ids) for each distinct word, where `n` is its occurrence count."""

    def count_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _COUNTED_BYTES):
            batch_counts = cut(batch["text"])[0].value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "n"])

    partial_counts = df.select("text").mapInArrow(count_words, "word string, n bigint")
    words = materialize(
        partial_counts.groupBy("word").agg(*columns(n="sum(n)")), "words"
    )
    # Each word expands to tens of lattice edges, which stay in its task and enter the sort presorted.
    n_partitions = max(
        get_parallelism(df.sparkSession), words.count() // _WORDS_PER_TASK
    )
    partitioned_df = words.repartition(n_partitions, "word").sortWithinPartitions(
        "word"
    )
    return materialize(
        segment_words(partitioned_df, model), "spellings", replacing=[words]
    )


def _broadcast_frequent_words(encodings: DataFrame, limit: int) -> Broadcast:
    """Broadcast (word, ids) for up to `limit` frequent short words, in whole frequency buckets."""
    short_words = encodings.filter(f"octet_length(word) <= {_FREQUENT_WORD_BYTES}")
    short_words = short_words.withColumn("level", F.expr("int(4 * log2(n))"))
    total_words, cutoff_level = 0, -1
    for level, n_words in sorted(
        short_words.groupBy("level").count().collect(), reverse=True
    ):
        total_words += n_words
        if total_words > limit:
            cutoff_level = level
            break
    frequent = (
        short_words.filter(f"level > {cutoff_level}").select("word", "ids").toArrow()
    )
    return encodings.sparkSession.sparkContext.broadcast(frequent.combine_chunks())


def _find_word_indices(
    words: pa.ChunkedArray, vocabulary: pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing.

    The hash table is built on the distinct `words`, by far the smaller side for a slice of text.
    """
    dict_encoded = words.combine_chunks().dictionary_encode()
    codes = pc.index_in(vocabulary, dict_encoded.dictionary).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(codes >= 0)
    vocabulary_idx = np.full(len(dict_encoded.dictionary), -1, np.int32)
    vocabulary_idx[codes[matched_idx]] = matched_idx
    return vocabulary_idx[dict_encoded.indices.to_numpy()]


def _list_rare_words(
    batches: Batches, cut: WordSplitter, frequent: Broadcast
) -> Batches:
    for batch in slice_batches(batches, "text"):
        words, offsets = cut(batch["text"])
        is_rare = _find_word_indices(words, frequent.value["word"]) < 0
        text_idx = np.searchsorted(offsets, np.flatnonzero(is_rare), side="right") - 1
        rare_words = pa.table(
            {"key": batch["key"].take(text_idx), "word": words.filter(is_rare)}
        )
        yield from rare_words.to_batches()


def _assemble_token_ids(
    batches: Batches, cut: WordSplitter, frequent: Broadcast, spell: _WordEncoder | None
) -> Batches:
    """Concatenate the token ids of each text's words, using the broadcast and rare-word lookups.

    Batches are sliced by uncompressed `size`, since the compression ratio can be arbitrarily high.
    """
    schema = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
    slices = (
        b[start:stop]
        for b in batches
        for start, stop in slice_bounds(b["size"].to_numpy())
    )
    for batch in slices:
        rare_encodings = pa.Table.from_struct_array(batch["rare"].flatten())
        lookup = pa.concat_tables(
            [table.cast(schema) for table in (frequent.value, rare_encodings)]
        )
        texts = decompress_texts(batch["text"])
        words, offsets = cut(texts)
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(_find_word_indices(words, lookup["word"]))
        )
        token_offsets = ids.offsets.take(offsets)
        token_ids = pa.ListArray.from_arrays(
            token_offsets, ids.values, mask=texts.is_null()
        )
        result = batch.drop_columns(["key", "text", "size", "place", "rare"])
        result = result.append_column("token_ids", token_ids)
        if spell:
            round_trips = pc.equal(spell(token_ids), texts).fill_null(True)
            result = result.append_column("round_trips", round_trips)
        yield result
