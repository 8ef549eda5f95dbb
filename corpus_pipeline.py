"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables.
All but the last preserve their input columns, including extra ones. The first stage drops texts that are
null or contain no letters, and the second drops duplicate rows. Rows with a null id pass through every
stage. Texts are evaluated in full regardless of length, and an empty input produces an empty output.

Each stage first applies any `tallyloom.llm.settings` that the session has not already set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyloom.llm.contamination import drop_contaminated
from tallyloom.llm.frames import settled
from tallyloom.llm.languages import drop_unidentified, fit_language_model
from tallyloom.llm.near_duplicates import drop_near_duplicates
from tallyloom.llm.personal_data import fit_tagger, redact_personal_data
from tallyloom.llm.personal_examples import build_examples_df
from tallyloom.llm.pieces import encode_and_check, load_vocabulary
from tallyloom.llm.settings import apply_corpus_settings
from tallyloom.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus's labelled languages.

    Junk text, other languages and ties between two languages are dropped. If ``lang`` has no labels,
    only texts without letters are dropped.
    """
    apply_corpus_settings(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 80% similarity on 5-word shingles.

    Among rows with the same id, one row with the maximum text value is kept.
    """
    apply_corpus_settings(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Nothing is dropped if the benchmark is empty."""
    apply_corpus_settings(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, merging overlapping spans, and recompute ``n_chars`` if present."""
    apply_corpus_settings(spark)
    redacted_df = redact_personal_data(docs, fit_tagger(build_examples_df(spark)))
    return redacted_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, verified by a round-trip decode. Other columns are dropped."""
    apply_corpus_settings(spark)
    return encode_and_check(docs, load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("sentencepiece", encode),
]


@settled
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES[:-1]:
        docs = settled(stage_fn)(spark, docs, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
