import pytest

import corpus_pipeline
from cartcast.llm.corpus import TABLE_SCHEMAS, load_piece_model, read_table
from cartcast.llm.staging import materialize
from cartcast.llm.tokenizer import decode
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

# The email address and low-quality documents are synthetic test data.
CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(60)} | {
    60: f"{generate_text(120, 60)} write to ann@mail.example"
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(120, doc_id).upper() for doc_id in range(100, 130)
} | dict.fromkeys(range(130, 160))
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2] + " one more"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, ["a", "a", "a", None][doc_id % 4])
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items()
    ]
    docs = documents(spark, rows + rows[:3]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs), corpus_dir), name
        )
        assert docs.dtypes == list(TABLE_SCHEMAS["documents"].items())
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(sorted(docs.select("doc_id", "text").collect()))
    filtered, deduplicated, redacted, mixed = stage_outputs
    assert dict(filtered) == CLEAN_DOCS | DUPLICATE_DOCS
    assert deduplicated == list(CLEAN_DOCS.items())
    assert redacted == [
        (doc_id, text.replace("ann@mail.example", "<EMAIL>"))
        for doc_id, text in deduplicated
    ]
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))

    tokenized_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        tokenized_df.select(
            "doc_id", decode(tokenized_df.token_ids, load_piece_model())
        ),
        mixed,
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
