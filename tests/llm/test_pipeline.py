"""The documents in these tests, including the email address, are synthetic."""

import re

import pytest

import corpus_pipeline
from tallyloom.folders import HadoopPath
from tallyloom.llm.pieces import load_vocabulary
from tallyloom.session import get_shared_folder
from tallyloom.staging import stage
from tests.compare import collect_rows, table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 8, 100)
    ]
    clean_rows += [
        (None, generate_text("no id", 50), None),
        (200, generate_text("long", 50_000), "aa"),
    ]
    dirty_rows = [
        (1, None, "aa"),
        (2, "", None),
        (3, "404 !", "bb"),
        (300, clean_rows[0][1] + " more", "aa"),
        clean_rows[1],
        (4, f"{generate_text(4, 80)} {BENCHMARK_TEXT}", "aa"),
        (5, f"{generate_text(5, 80)} jo@example.com", "aa"),
    ]
    docs_df = add_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(*row, None, None) for row in clean_rows + dirty_rows],
        )
    )
    input_dtypes = docs_df.dtypes
    extra_row_counts = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        extra_row_counts.append(docs_df.count() - len(clean_rows))
    assert extra_row_counts == [4, 2, 1, 1, 1]
    decode = load_vocabulary().processor.decode
    expected = [
        *(row[:2] for row in clean_rows),
        (5, f"{generate_text(5, 80)} [EMAIL]"),
    ]
    assert sort_rows(
        (doc_id, decode(ids)) for doc_id, _, ids, _ in collect_rows(docs_df)
    ) == sort_rows(expected)


def test_pipeline_cleans_sample_corpus(spark, sample_dir):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet").select(
                "doc_id", "text"
            )
        )
    )
    benchmark_items = [
        item.upper()
        for _, item in collect_rows(
            spark.read.parquet(f"{sample_dir}/benchmark.parquet")
        )
    ]
    deduplicated_ids = {
        doc_id for doc_id, *_, is_kept in brute_force(texts.items()) if is_kept
    }
    expected_ids = {
        doc_id
        for doc_id in deduplicated_ids
        if not any(item in texts[doc_id].upper() for item in benchmark_items)
    }
    decode = load_vocabulary().processor.decode
    decoded_texts = {
        doc_id: decode(ids)
        for doc_id, _, ids, _ in collect_rows(corpus_pipeline.run(spark, sample_dir))
    }
    assert decoded_texts.keys() <= expected_ids and len(decoded_texts) >= 0.97 * len(
        expected_ids
    )
    assert not any("@" in text for text in decoded_texts.values())
    assert all(
        text == texts[doc_id]
        for doc_id, text in decoded_texts.items()
        if not re.search("[0-9]", texts[doc_id])
    )


def test_stages_require_only_id_and_text_columns(spark, corpus_dir):
    docs_df = documents(spark, [(1, "some words"), (2, "123")])
    for transform in (corpus_pipeline.filter_languages, corpus_pipeline.redact):
        docs_df = transform(spark, docs_df, corpus_dir)
    assert collect_rows(docs_df) == [(1, "some words")]


def test_empty_corpus_runs_and_leaves_no_intermediate_output(spark, corpus_dir):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{corpus_dir}/documents.parquet")
    shared_dir = HadoopPath(spark, get_shared_folder(spark))
    n_before = len(shared_dir.names())
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
    assert len(shared_dir.names()) == n_before + 1
