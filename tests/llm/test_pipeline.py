"""Test each pipeline stage on synthetic cases, edge-case rows and the sample tables."""

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.support import load, random_text, with_conflicting_columns, replace_words
from tests.support import assert_rows
from wordlean.llm.tables import SCHEMAS
from wordlean.session import create_small_dataframe, store

# The insults and the email address are synthetic test data.
TOXIC_DOCS = [(100 + i, f"{random_text(i, 40)} wretch wretch") for i in range(30)]
CLEAN_DOCS = [(200 + i, random_text(("clean", i), 40)) for i in range(200)]
KNOWN_ISSUE_DOCS = [
    (1, random_text("original", 80)),
    (2, random_text("original", 80)),
    (3, replace_words(random_text("original", 80), [40])),
    (4, f"{random_text('host', 50)} {replace_words(random_text('item', 20), [9])}"),
    (5, "write to someone@example.com"),
]
EDGE_CASE_DOCS = [
    (None, "no id"),
    (6, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
    (9, random_text("long", 50_000)),
]


def write_corpus(spark, folder, docs):
    tables = {
        "documents": [(i, text, None, None, len(text or "")) for i, text in docs],
        "labels": [(i, None, int(i < 200)) for i, _ in TOXIC_DOCS + CLEAN_DOCS],
        "benchmark": [(0, random_text("item", 20))],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, TOXIC_DOCS + CLEAN_DOCS + KNOWN_ISSUE_DOCS + EDGE_CASE_DOCS
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    input_dtypes = docs_df.dtypes
    expected_ids = [row.doc_id for row in docs_df.collect()]
    removed_ids_by_stage = [[i for i, _ in TOXIC_DOCS], [2, 3, 8], [4], [], []]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        docs_df = store(stage(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert_rows(docs_df.select("doc_id"), zip(expected_ids))
        assert name == "sentencepiece" or docs_df.dtypes == input_dtypes
    assert_rows(
        docs_df.where("doc_id = 5").select("text", "n_chars"),
        [("write to [EMAIL]", 16)],
    )
    assert docs_df.where("NOT round_trip").isEmpty()


def test_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.fixture
def executors_lost_after_each_write(spark, monkeypatch):
    """Simulate executor loss by discarding all shuffle output after each Parquet write."""
    writer_type = type(spark.range(1).write)
    spark_env = spark._jsc.sc().env()
    original_write = writer_type.parquet

    def write_and_drop_shuffle_output(writer, path):
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(writer_type, "parquet", write_and_drop_shuffle_output)


def test_cleans_sample_corpus_despite_executor_loss(
    spark, sample_folder, executors_lost_after_each_write
):
    result_rows = (
        corpus_pipeline.run(spark, sample_folder).drop("ids", "alternatives").collect()
    )
    original_texts = dict(load(sample_folder, "documents", "doc_id", "text"))
    benchmark_items = [text for (text,) in load(sample_folder, "benchmark", "text")]
    assert 0.7 * len(original_texts) < len(result_rows) < 0.9 * len(original_texts)
    groups = plain.near_duplicate_groups(
        [(row.doc_id, original_texts[row.doc_id]) for row in result_rows]
    )
    assert all(is_retained for *_, is_retained in groups)
    for row in result_rows:
        assert row.round_trip and not plain.certain_pii(row.text)
        assert not any(item in row.text for item in benchmark_items)
