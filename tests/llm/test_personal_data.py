"""All names, addresses, numbers and credentials in these tests are synthetic."""

import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import personal_data, queries
from tallyloom.llm.crf import LinearChainCRF
from tallyloom.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from tallyloom.llm.personal_examples import (
    EXAMPLES_SCHEMA,
    build_examples_df,
    make_examples,
)
from tallyloom.llm.personal_patterns import pattern_spans
from tests.compare import collect_rows, table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.sentences import parse_labelled_sentences

TEXT_FRAGMENTS = [
    *"a_@.-+ (é٣07",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0003",
    "4111 1111 1111 1111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(build_examples_df(spark))


def find_expected_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number):
        return (
            sum(
                sum(map(int, str(int(digit) << i % 2)))
                for i, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_patterns_match_reference_regexes(fragments):
    assert pattern_spans("".join(fragments)) == find_expected_spans("".join(fragments))


def test_patterns_run_in_linear_time():
    assert (
        pattern_spans(
            "1" * 300_000 + " " + "a" * 300_000 + "@" * 100_000 + "9" * 9000 + ".1.1.1"
        )
        == []
    )


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_finds_highest_scoring_labels(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(
        rng.normal(size=(50, 3)) * 2 + [2, 0, 0], rng.normal(size=(3, 3))
    )
    feature_indices = rng.integers(50, size=(2, 13))
    offsets = np.array([0, 0, 1, 7, 13])
    emissions = model.emissions(feature_indices)

    def find_best_labels(start, end):
        def score(labels):
            transition_score = sum(
                model.transitions[transition]
                for transition in pairwise((0, *labels, 0))
            )
            return emissions[range(start, end), labels].sum() + transition_score

        return max(product(range(3), repeat=end - start), key=score)

    assert model.decode(feature_indices, offsets).tolist() == [
        label for span in pairwise(offsets[1:]) for label in find_best_labels(*span)
    ]


def test_held_out_precision_and_recall(tagger):
    examples = make_examples(1000, seed=1)
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.spans([row["text"] for row in examples]))
        for span in spans
    }
    expected = {
        (i, *span.values()) for i, row in enumerate(examples) for span in row["spans"]
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_precision_and_recall_on_handwritten_sentences(tagger):
    texts, expected = parse_labelled_sentences()
    predicted = {
        (i, *span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) >= 0.85 * len(predicted) and len(
        predicted & expected
    ) >= 0.75 * len(expected)


def test_detects_pii_without_context_cues_and_ignores_lookalikes(tagger):
    expected = {
        "Maria Gonzalez met John Smith": ["Maria Gonzalez", "John Smith"],
        "Contact: Jane Doe, 221B Baker St": ["Jane Doe", "221B Baker St"],
        "born on March 5, 1984": ["March 5, 1984"],
        "Dear Customer, thank you": [],
        "In 2019 Wall Street fell": [],
        "MD5 0f3a9c1e5b7d2468ace013579bdf8642 at 1714550400123456": [],
    }
    predicted = tagger.spans(list(expected))
    assert {
        text: [text[start:end] for _, start, end in spans]
        for text, spans in zip(expected, predicted)
    } == expected


def test_chunked_tagging_preserves_spans_and_limits_memory(tagger, monkeypatch):
    text = " ".join(row["text"] for row in make_examples(1000, seed=2))
    expected = tagger.spans([text])
    monkeypatch.setattr(personal_data, "CHARS_AT_ONCE", 1000)
    tracemalloc.start()
    chunked_spans = tagger.spans([text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunked_spans == expected and peak_bytes < 15 * len(text)


def test_pii_job_matches_reference_regexes(spark, sample_dir, tmp_path):
    texts = [
        text
        for (text,) in collect_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet").select("text")
        )
    ]
    texts += [
        None,
        "",
        *(
            "".join(np.random.default_rng(seed).choice(TEXT_FRAGMENTS, 30))
            for seed in range(200)
        ),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(collect_rows(queries.pii_spans(spark, tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in find_expected_spans(text or "")
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(
            ",".join(expected_spans).encode()
        ).hexdigest() and spans.startswith(",".join(expected_spans))
    assert all(any(row[i] for row in rows) for i in range(1, 5))


def test_plain_prose_and_headlines_have_no_spans(tagger):
    texts = [generate_text(1, 3000, language) for language in SYLLABLES]
    texts += [
        texts[0].upper(),
        texts[1].title(),
        texts[2].replace(" ", ". ").title(),
        "Buy " * 500,
        "Version 2.0.",
    ]
    assert tagger.spans(texts) == [[]] * len(texts)


def test_tagger_separates_adjacent_numbers_missed_by_patterns(tagger):
    text = "sent by +1 (555) 010-9999 4111111111111111 5500005555555559 last week"
    assert pattern_spans(text) == []
    assert [
        (kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]
    ] == [
        ("telephone", "1 (555) 010-9999"),
        ("id_number", "4111111111111111"),
        ("id_number", "5500005555555559"),
    ]


def test_redaction_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(1, 100_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "!?", "!?"),
        (None, "🙂 jo@mail.example.com", "🙂 [EMAIL]"),
        (4, "ask Mr. Arlo Quenby about it", "ask Mr. [NAME] about it"),
        (4, "ask Mr. Arlo Quenby about it", "ask Mr. [NAME] about it"),
        (
            5,
            'use token = "0f3a9c1e5b7d2468ace013579bdf8642" here',
            'use token = "[SECRET]" here',
        ),
        (6, "x 10.0.0.1@example.com y +1 (555) 010-9999", "x [EMAIL] y [PHONE]"),
        (7, f"{long_text} 4111 1111 1111 1111", f"{long_text} [CARD]"),
    ]
    df = add_conflicting_columns(
        documents(spark, [row[:2] for row in cases], n_partitions=9)
    )
    redacted_df = redact_personal_data(df, tagger)
    assert redacted_df.columns == df.columns
    assert sort_rows(row[:2] for row in collect_rows(redacted_df)) == sort_rows(
        row[::2] for row in cases
    )


def test_spans_use_code_point_offsets_and_tagger_only_adds_new_spans(spark, tagger):
    df = add_conflicting_columns(
        documents(spark, [(1, "🙂 pay 4111111111111111 to Dr. Ina Vale now")])
    )
    (row,) = find_personal_data(df, tagger).collect()
    assert (row.pattern_spans, row.tagged_spans) == (
        [("card", 6, 22)],
        [("name", 30, 38)],
    )
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None), ("", []), ("a b", [None, {"kind": None, "start": 0, "end": 1}])],
    ],
)
def test_tagger_without_valid_examples_returns_no_spans(spark, rows):
    assert fit_tagger(table(spark, EXAMPLES_SCHEMA, rows)).spans(
        ["Mr. Arlo Quenby", ""]
    ) == [[], []]
