"""Predefined jobs on corpus tables. Each takes a Spark session and the directory containing the tables.

Each job first applies any `tallyloom.llm.settings` that are not already set on the session.
Where a result can be expressed in plain SQL, a ``.sql`` file of the same name gives the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyloom.functions.columns import typed_literal
from tallyloom.llm.chats import digest_conversations, format_conversations
from tallyloom.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    top_collocations,
)
from tallyloom.llm.contamination import find_contamination
from tallyloom.llm.languages import fit_language_model, identify_languages
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallyloom.llm.personal_data import find_personal_data, fit_tagger
from tallyloom.llm.personal_examples import build_examples_df
from tallyloom.llm.personal_patterns import PATTERN_KINDS
from tallyloom.llm.pieces import encode_and_check, load_vocabulary
from tallyloom.llm.search import build_index, search_top_k
from tallyloom.llm.settings import apply_corpus_settings
from tallyloom.llm.sign_tables import Closeness
from tallyloom.llm.similar_vectors import group_similar_vectors
from tallyloom.llm.substrings import remove_repeated_passages
from tallyloom.llm.urls import ALLOW, BLOCK, classify_urls
from tallyloom.llm.vector_codes import compress_vectors, with_group_error
from tallyloom.llm.vectors import quantize
from tallyloom.sources.tables import read_table

URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(
        _load_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity of 4-word shingles."""
    return group_near_duplicates(
        _load_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`. Pages that match no rule are allowed."""
    rules = typed_literal(
        URL_RULES, "array<struct<verdict string, host string, path string>>"
    )
    classified_df = classify_urls(
        _load_table(spark, data_dir, "pages"), spark.range(1).select(inline(rules))
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches among all embeddings for every 50th embedding, by quantised inner product."""
    vectors = _load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_and_check(
        _load_table(spark, data_dir, "documents"), load_vocabulary()
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their locations."""
    return scan_licenses(_load_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matching benchmark items."""
    contamination_df = find_contamination(
        _load_table(spark, data_dir, "documents"),
        _load_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_items", "leaks"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = _load_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous", "unfamiliar"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = find_personal_data(
        _load_table(spark, data_dir, "documents"), fit_tagger(build_examples_df(spark))
    )
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and digests of each conversation's turns and loss mask, parsed from its formatted text."""
    return digest_conversations(
        format_conversations(_load_table(spark, data_dir, "conversations"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among those occurring at least ten times."""
    config = CollocationConfig(max_words=3, min_count=10, nested_percent=50)
    return top_collocations(
        mine_collocations(_load_table(spark, data_dir, "documents"), config), 2000
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group at a cosine similarity threshold of 0.9."""
    return group_similar_vectors(
        _load_table(spark, data_dir, "embeddings"), Closeness(min_cosine=0.9)
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to a 16-byte code and report the squared error per row and per label."""
    vector = quantize(col("embedding")).alias("vector")
    vectors = _load_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", vector
    )
    codebooks, encoded_df = compress_vectors(
        vectors, n_parts=16, n_entries=64, n_rounds=2
    )
    return with_group_error(encoded_df.drop("vector"), "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(apply_corpus_settings(spark), data_dir, name)
