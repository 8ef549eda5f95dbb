import random
import re
from itertools import groupby

import pytest

from tallyloom.llm import substrings
from tallyloom.llm.substrings import remove_repeated_passages
from tests.compare import collect_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def get_ngrams(text):
        return zip(*(split(text)[offset:] for offset in range(window)))

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(split(text))), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), len(removed_positions), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], kept_words


def assert_matches_brute_force(df, rows, window):
    result_df = remove_repeated_passages(df, window).select(
        "doc_id", "n_words", "n_removed", "removed", "kept_text"
    )
    assert sort_rows(
        (*row[:4], split(row[4])) for row in collect_rows(result_df)
    ) == sort_rows(brute_force(rows, window))


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_removed_passages_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BLOCK", block_bytes)
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", block_bytes)
    rng = random.Random(1)
    separators = [" ", "\n", "\t ", "\x0b"]
    vocabulary = [
        "a",
        "A",
        "é",
        "a\u00a0b",
        "a\0",
        "longer-than-16-bytes",
        "longer-than-16-byteS",
    ]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(vocabulary, k=rng.randrange(40))
        )
        for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), 80), texts))
    assert_matches_brute_force(documents(spark, rows), rows, window=4)


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 13)
    long_text = generate_text(2, 120_000)
    rows = [
        (1, f"{passage} {passage}"),
        (2, passage),
        (2, passage),
        (2, f"own {passage}"),
        (None, passage),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, passage.rpartition(" ")[0]),
        (7, long_text),
        (8, f"before {long_text} after"),
        (None, None),
    ]
    assert_matches_brute_force(
        add_conflicting_columns(documents(spark, rows)), rows, window=13
    )
    assert_matches_brute_force(documents(spark, []), [], window=13)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, "a b c"), (2, " x\ta b c\n\ny  z a b c "), (3, None)]
    result_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows)), window=3
    )
    expected = [(1, "a b c", "extra"), (2, " x\ty  z ", "extra"), (3, None, "extra")]
    assert (
        sorted(collect_rows(result_df.select("doc_id", "kept_text", "repeats")))
        == expected
    )
