"""Tests for the built-in jobs, run against the sample tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyloom.llm import queries
from tallyloom.llm.pieces import load_vocabulary
from tallyloom.queries import get_equivalent_sql, get_public_jobs
from tests.compare import arrow_to_rows, assert_rows_equal, collect_rows, run_sql


def read_texts_by_id(sample_dir, table_name="documents"):
    return dict(
        row[:2]
        for row in arrow_to_rows(
            pq.read_table(Path(sample_dir, f"{table_name}.parquet"))
        )
    )


@pytest.mark.parametrize(
    "job", [job for job in get_public_jobs(queries).values() if get_equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(spark, sample_dir, job):
    result_df = job(spark, sample_dir)
    expected = run_sql(get_equivalent_sql(job), sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, arrow_to_rows(expected))


def test_token_ids_match_sentencepiece(spark, sample_dir):
    encode = load_vocabulary().processor.encode
    expected = [
        (doc_id, len(encode(text)), encode(text), True)
        for doc_id, text in read_texts_by_id(sample_dir).items()
    ]
    assert_rows_equal(queries.sentencepiece_round_trip(spark, sample_dir), expected)


def test_decontamination_flags_documents_containing_benchmark_items(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    benchmark_items = read_texts_by_id(sample_dir, "benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item.upper() in text.upper() for item in benchmark_items)
    }
    flagged_df = (
        queries.decontamination(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert {doc_id for (doc_id,) in collect_rows(flagged_df)} == expected_ids != set()


def test_license_scan_detects_named_licenses(spark, sample_dir):
    keywords = {
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "gnu general",
        "MIT": "mit license",
    }
    texts = read_texts_by_id(sample_dir)
    for doc_id, licenses, _ in collect_rows(queries.license_scan(spark, sample_dir)):
        assert keywords.keys() & licenses == {
            name
            for name, keyword in keywords.items()
            if keyword in texts[doc_id].lower()
        }


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.95


def test_pii_is_detected_only_in_texts_with_digits(spark, sample_dir):
    texts = read_texts_by_id(sample_dir)
    for row in queries.pii_spans(spark, sample_dir).collect():
        assert row.n_email == texts[row.doc_id].count("@")
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
