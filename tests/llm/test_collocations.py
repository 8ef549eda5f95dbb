import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import ngram_counts
from tallyloom.llm.automata import END, CountTransducer, Ngrams, build_symbol_table
from tallyloom.llm.collocations import (
    CollocationConfig,
    split_score,
    mine_collocations,
    top_collocations,
)
from tallyloom.llm.ngram_counts import count_ngrams
from tests.compare import collect_rows, table
from tests.llm.corpus import add_conflicting_columns, generate_words

TEXT_SCHEMA = "lang string, text string"
MAX_DEPTH = 4

counter_strategy = st.dictionaries(
    st.lists(
        st.sampled_from([b"", b"a", b"b", b"\xff", b"a long symbol"]),
        min_size=1,
        max_size=MAX_DEPTH,
    ).map(tuple),
    st.integers(1, 3) | st.integers(1, 2**30),
    min_size=1,
)


def counter_to_transducer(counter):
    symbols, labels = build_symbol_table(
        pa.array([word for ngram in counter for word in ngram])
    )
    labels = iter(labels)
    paths = np.array(
        [
            [next(labels) if depth < len(ngram) else END for depth in range(MAX_DEPTH)]
            for ngram in counter
        ]
    ).T
    return CountTransducer.of_sorted(
        Ngrams(symbols, paths, np.array(list(counter.values()))).summed()[0]
    )


def transducer_to_counter(transducer):
    symbols, paths, counts = CountTransducer.from_bytes(transducer.to_bytes()).ngrams()
    return {
        tuple(symbols[label - 1].as_py() for label in path if label): count
        for path, count in zip(paths.T, counts)
    }


def brute_force(rows, config, n_phrases):
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        counts = Counter()
        for text in (
            text or ""
            for row_lang, text in rows
            if ("und" if row_lang is None else row_lang) == lang
        ):
            for segment in re.split("[.,;:!?\n-\r]", text.encode().lower().decode()):
                tokens = re.findall("[^ \t]+", segment)
                for size in range(1, config.max_words + 1):
                    counts.update(zip(*(tokens[offset:] for offset in range(size))))
        n_tokens = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        candidates = {
            " ".join(ngram): count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        scored = []
        for phrase, count in candidates.items():
            enclosing_counts = [
                other_count
                for other, other_count in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if not any(
                100 * other_count >= config.nested_percent * count
                for other_count in enclosing_counts
            ):
                ngram = tuple(phrase.split(" "))
                splits = [
                    (k, counts[ngram[:k]], counts[ngram[k:]])
                    for k in range(1, len(ngram))
                ]
                score, _, left_count, right_count = min(
                    (10**6 * count * count // (left * right), k, left, right)
                    for k, left, right in splits
                )
                scored.append((phrase, count, left_count, right_count, n_tokens, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:n_phrases], 1)
        )


def generate_corpus():
    rng = random.Random(0)
    terms = [
        *generate_words(0, 12),
        "the",
        "the",
        "THE",
        "new york",
        "new york city",
        "la la la la",
    ]
    terms += ["É é", "a\u00a0b", "🙂 \uffff"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    texts = (
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randrange(120))
        )
        for _ in range(150)
    )
    return [(rng.choice(["en", "en", "de", "", None, "und"]), text) for text in texts]


def collect_top_collocations(df, config, n_phrases):
    return sorted(
        collect_rows(top_collocations(mine_collocations(df, config), n_phrases))
    )


@settings(deadline=None)
@given(st.lists(counter_strategy, min_size=1, max_size=4), st.integers(1, 5))
def test_union_sums_counts(counters, min_count):
    totals = sum(map(Counter, counters), Counter())
    transducers = [
        CountTransducer.from_bytes(counter_to_transducer(counter).to_bytes())
        for counter in counters
    ]
    assert transducer_to_counter(CountTransducer.union(transducers, min_count)) == {
        ngram: count for ngram, count in totals.items() if count >= min_count
    }


@settings(deadline=None)
@given(counter_strategy, counter_strategy)
def test_compose_multiplies_counts(left, right):
    composed = counter_to_transducer(left).compose(counter_to_transducer(right))
    assert transducer_to_counter(composed) == {
        ngram: count * right[ngram] for ngram, count in left.items() if ngram in right
    }


def test_common_suffixes_share_states():
    transducer = counter_to_transducer(
        {
            (first, second, b"z"): 1
            for first in (b"a", b"b", b"c")
            for second in (b"x", b"y")
        }
    )
    assert [len(layer.labels) for layer in transducer.layers] == [3, 2, 1, 0]


@pytest.mark.parametrize(
    "phrasing",
    [
        CollocationConfig(),
        CollocationConfig(max_words=5, min_count=3, nested_percent=70),
    ],
)
def test_collocations_match_brute_force(spark, phrasing):
    expected = sorted(brute_force(generate_corpus(), phrasing, 40))
    assert (
        collect_top_collocations(
            table(spark, TEXT_SCHEMA, generate_corpus()).repartition(3), phrasing, 40
        )
        == expected
        != []
    )


def test_output_is_independent_of_sharding_and_partitioning(
    spark, monkeypatch, as_if_huge
):
    for name, size in {
        "TEXT_PER_SHARD": 900,
        "TEXT_PER_RANGE": 4000,
        "FAN_OUT": 3,
        "LOOKUPS_PER_LANE": 20,
    }.items():
        monkeypatch.setattr(ngram_counts, name, size)
    df = table(spark, TEXT_SCHEMA, generate_corpus()).repartition(5)
    assert collect_top_collocations(df, CollocationConfig(), 2000) == sorted(
        brute_force(generate_corpus(), CollocationConfig(), 2000)
    )


def test_range_partitioning_splits_skewed_bigram_prefix(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "TEXT_PER_RANGE", 40_000)
    counts = count_ngrams(
        spark.range(50_000).selectExpr("'en' AS lang", "'of the w' || id AS text"),
        max_words=3,
    )
    sizes = [
        len(CountTransducer.from_bytes(serialized).ngrams().counts)
        for _, serialized in collect_rows(counts.transducers)
    ]
    assert len(sizes) >= 16 and max(sizes) < 1.5 * sum(sizes) / len(sizes)
    queries_df = table(
        spark,
        "path array<binary>",
        [([b"en", b"of", b"the"],), ([b"en", b"the", b"of"],), ([b"de"],)],
    )
    assert sorted(count for _, count in collect_rows(counts.look_up(queries_df))) == [
        0,
        0,
        50_000,
    ]


def test_single_large_text_is_balanced_across_ranges(spark):
    text_expr = (
        "array_join(transform(sequence(1, 600000), no -> 'w' || no), ' ') AS text"
    )
    counts = count_ngrams(
        spark.range(1).selectExpr("'en' AS lang", text_expr), max_words=2
    )
    sizes = [
        len(CountTransducer.from_bytes(serialized).ngrams().counts)
        for _, serialized in collect_rows(counts.transducers)
    ]
    assert (
        sum(sizes) == 1_200_000
        and max(sizes) < 1.3 * sum(sizes) / counts.ranges.n_ranges
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("en", " . "),
        ("rare", "one two"),
        ("long", "to and fro " * 150_000),
    ]
    rows += [("en", "b a. a b"), (None, "X y")] * 10
    actual = collect_top_collocations(
        add_conflicting_columns(table(spark, TEXT_SCHEMA, rows)),
        CollocationConfig(),
        2000,
    )
    assert actual == sorted(brute_force(rows, CollocationConfig(), 2000))
    assert [row[:3] for row in actual if row[0] != "long"] == [
        ("en", 1, "a b"),
        ("en", 2, "b a"),
        ("und", 1, "x y"),
    ]


@pytest.mark.parametrize("rows", [[], [("en", "..."), ("en", None)]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        collect_top_collocations(
            table(spark, TEXT_SCHEMA, rows), CollocationConfig(), 10
        )
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15),
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**12, 9 * 10**12 + 7, 10**13 - 1),
    ]
    scores_df = table(spark, "a bigint, l bigint, r bigint", counts).select(
        split_score("a", "l", "r")
    )
    assert collect_rows(scores_df) == [
        (10**6 * count * count // (left * right),) for count, left, right in counts
    ]
