"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.compare import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "root",
    "group",
    "label",
    "payload",
    "bucket",
    "repeats",
    "repeats_of",
    "computed",
    "found",
    "place",
    "lead",
    "changed",
    "page",
    "winner",
    "chunk",
    "first",
    "shingles",
    "part",
    "turns",
    "distance",
    "draw",
    "Score",
    "kept",
    "n_words",
    "leaks",
    "token_ids",
    "pattern_spans",
    "host",
    "verdict",
    "more",
    "odd.name",
)

SYLLABLES = {
    "aa": ["th", "ing", "er", "wh", "ou", "ly", "an"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "ver", "en"],
    "cc": ["eau", "é", "oi", "que", "ment", "è", "an"],
}


def documents(spark, rows, n_partitions=3):
    return table(spark, DOCUMENT_SCHEMA, rows).repartition(n_partitions)


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_words(seed, n_words, language="aa"):
    rng = random.Random(f"{seed}-{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, language="aa"):
    return " ".join(generate_words(seed, n_words, language))


def sort_rows(rows):
    return sorted(rows, key=repr)
