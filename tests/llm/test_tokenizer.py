import os
import random
from functools import cache
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import zstandard

from cartcast.errors import ModelError
from cartcast.llm.corpus import PIECE_MODEL_FILE, load_piece_model
from cartcast.llm.piece_model import BYTE, NORMAL, PieceModel
from cartcast.llm.tokenizer import (
    FREQUENT_WORDS,
    _assemble_token_ids,
    _list_rare_words,
    decode,
    encode,
)
from cartcast.llm.word_cuts import WordSplitter
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize(
    "frequent_words", [FREQUENT_WORDS, 50], ids=["broadcast", "joined"]
)
def test_token_ids_match_sentencepiece(spark, model, library, frequent_words):
    rng = random.Random(0)
    pieces = list(model.ids_of(NORMAL))
    texts = ["".join(rng.choices(pieces, k=20)) for _ in range(200)]
    texts += [
        "".join(rng.choices(letters, k=50)) for letters in ["ab ", "-= ", "aeinst"] * 40
    ]
    texts += [character * n + "x" for character in " -.a\n" for n in range(1, 50)]
    texts += [
        "<s> <0x41> <unk>",
        "𝔘😀\0\r\n\t 汉字 e\u0301",
        generate_text(100_000, "long"),
    ]
    docs = documents(spark, enumerate(texts))
    encoded = encode(
        docs, model, verify=True, keep_order=True, frequent_words=frequent_words
    )
    result = encoded.select(
        "doc_id", "token_ids", decode(encoded.token_ids, model), "round_trips"
    )
    assert result.collect() == [
        (n, library.encode(t), t, True) for n, t in enumerate(texts)
    ]


def test_sentencepiece_tokens_do_not_cross_word_boundaries(model, library):
    rng = random.Random(1)
    pieces = list(model.ids_of(NORMAL))
    surfaces = model.surfaces()
    texts = [
        "".join(rng.choices(pieces[:size], k=200)) for size in [300, 3000, None] * 100
    ]
    words, offsets = WordSplitter(model)(pa.array(texts, pa.binary()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        word_ends, token_ends = (
            set(accumulate(pc.binary_length(parts).to_pylist()))
            for parts in (words[start:stop], surfaces.take(library.encode(text)))
        )
        assert word_ends <= token_ends and len(word_ends) > len(text.split())


@pytest.mark.parametrize("step", ["listing rare words", "assembling"])
def test_chunk_size_is_bounded_for_highly_compressible_text(model, step):
    text, n_rows = b" ".join([b"the"] * 10_000), 150
    splitter, chunk_sizes = WordSplitter(model), []

    def split_spy(texts: pa.Array):
        chunk_sizes.append(pc.sum(pc.binary_length(texts)).as_py())
        return splitter(texts)

    lookup = pa.table({"word": [" a"], "ids": pa.array([[5]], pa.list_(pa.int32()))})
    broadcast = SimpleNamespace(value=lookup)
    if step == "assembling":
        row = {
            "key": 0,
            "place": 0,
            "size": len(text),
            "text": zstandard.compress(text),
        }
        rare_words = pa.array(
            [[(" the", [7])]] * n_rows, pa.list_(pa.struct(lookup.schema))
        )
        batch = pa.RecordBatch.from_pylist([row] * n_rows).append_column(
            "rare", rare_words
        )
        result = pa.Table.from_batches(
            _assemble_token_ids([batch], split_spy, broadcast, spell=None)
        )
        assert result["token_ids"].to_pylist() == [[7] * 10_000] * n_rows
    else:
        batch = pa.record_batch({"key": range(n_rows), "text": [text] * n_rows})
        result = pa.Table.from_batches(_list_rare_words([batch], split_spy, broadcast))
        assert result["word"].unique().to_pylist() == [" the"]
        assert result["key"].unique().to_pylist() == list(range(n_rows))
    assert sum(chunk_sizes) == n_rows * len(text) and max(chunk_sizes) <= (
        1 << 20
    ) + len(text)


def test_unigram_model_selects_most_likely_segmentation(spark):
    # Synthetic vocabulary.
    rng = random.Random(0)
    pieces = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(1, 4))) for _ in range(60)}
    )
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    unigram = PieceModel(
        pieces=(*(f"<0x{byte:02X}>" for byte in range(256)), *pieces),
        scores=(*[0.0] * 256, *scores.values()),
        kinds=(*[BYTE] * 256, *[NORMAL] * len(pieces)),
        is_bpe=False,
        leading_space=False,
    )

    @cache
    def best_score(text: str) -> float:
        options = (
            s + best_score(text[len(p) :])
            for p, s in scores.items()
            if text.startswith(p)
        )
        return max(options, default=0.0)

    texts = ["".join(rng.choices("ab ", k=25)) for _ in range(50)]
    docs = documents(spark, [(n, text + "é") for n, text in enumerate(texts)])
    for row in encode(docs, unigram, verify=True).collect():
        actual_score = sum(unigram.scores[token_id] for token_id in row.token_ids)
        assert row.round_trips and row.token_ids[-2:] == list("é".encode())
        assert actual_score == pytest.approx(best_score(texts[row.doc_id]))


def test_handles_edge_case_rows(spark, model, library, tiny_tasks):
    rows = [(1, None), (1, ""), (None, " "), *[(2, "twice told")] * 6, (3, "a▁b")]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    expected = [
        (
            n,
            None,
            None,
            *CONFLICTING_COLUMNS,
            None if t is None else library.encode(t),
            t != "a▁b",
        )
        for n, t in rows
    ]
    assert_same_rows(encode(docs, model, verify=True, frequent_words=0), expected)


def test_long_word_round_trips_and_invalid_utf8_is_replaced(spark, model, library):
    docs = spark.sql(
        "FROM VALUES (1, repeat('été', 9000)), (2, string(X'61FF')) t(doc_id, text)"
    )
    long_word_row, invalid_utf8_row = (
        encode(docs, model, verify=True).orderBy("doc_id").collect()
    )
    assert long_word_row.round_trips
    assert invalid_utf8_row.token_ids == library.encode("a�")


def test_handles_empty_input(spark, model):
    assert encode(documents(spark, []), model).isEmpty()


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    (word_id,), lead_byte_id = library.encode("word"), model.byte_ids()[0xC3]
    cases = [
        ([1, word_id, 2], "word"),
        ([word_id, 0, -1, None, 10**6], "word" + " ⁇ " * 4),
    ]
    cases += [([lead_byte_id], "�"), ([], ""), (None, None)]
    df = spark.createDataFrame(cases, "ids array<int>, text string")
    assert df.select("ids", decode(df.ids, model)).collect() == cases


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ModelError, match="no byte fallback"):
        PieceModel.from_bytes(b"")
