"""Mine collocations, such as terms and names, for each language in a corpus.

A phrase that occurs ``a`` times is split into a prefix and a suffix, which occur ``l`` and ``r``
times. The split scores ``a * a / (l * r)`` in parts per million: P(phrase | prefix) times
P(phrase | suffix). A phrase's score is the minimum over its splits. All counts come from `ngram_counts`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.frames import settled
from tallyloom.llm.languages import UNDETERMINED
from tallyloom.llm.ngram_counts import count_ngrams
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import first_rows
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

MAX_SCORE = 1_000_000
LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as a nested fragment if a longer candidate containing it accounts for at
    least ``nested_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A phrase has at least two words and occurs at least once."
            )


@settled
def mine_collocations(
    documents: DataFrame, phrasing: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return one scored row per ``lang`` and ``phrase``.

    Each row has the phrase count ``a``, the ``l``, ``r`` and ``score`` of its lowest-scoring split, and
    the language's total word count ``n``. Ties between splits go to the earliest.

    A-Z is lower-cased. Words are separated by spaces and tabs, phrases never span ``.,;:!?`` or a line
    break, and overlapping occurrences are all counted.

    Only ``lang`` and ``text`` are read, so duplicate rows are counted again. A null language becomes
    ``und``. Null and empty texts contribute no words, and long texts are never truncated.
    """
    texts_df = documents.select(
        coalesce("lang", lit(UNDETERMINED)).alias("lang"), "text"
    ).dropna()
    ngram_counts = count_ngrams(texts_df, phrasing.max_words, phrasing.min_count)
    frequent_df = stage(ngram_counts.listing())
    subphrases_df = stage(
        ngram_counts.look_up(_explode_splits(frequent_df.filter("size(path) > 2")))
    )

    # Counts never increase as a phrase grows, so it is enough to check candidates that are one word longer.
    fragments_df = subphrases_df.filter(
        f"size(path) > 2 AND 100 * a >= {phrasing.nested_percent} * count"
    )
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(side)
        for side in ("l", "r")
    )
    splits_df = (
        subphrases_df.groupBy("whole", "a", "cut")
        .agg(*side_counts)
        .withColumn("score", split_score("a", "l", "r"))
    )
    min_split_df = splits_df.groupBy("whole", "a").agg(
        F.min(struct("score", "cut", "l", "r")).alias("weakest")
    )
    phrases_df = min_split_df.join(
        fragments_df.selectExpr("path AS whole"), "whole", "left_anti"
    ).selectExpr(
        "string(whole[0]) AS lang",
        "array_join(CAST(slice(whole, 2, size(whole)) AS array<string>), ' ') AS phrase",
        "a",
        "weakest.*",
    )
    word_counts_df = frequent_df.filter("size(path) = 1").selectExpr(
        "string(path[0]) AS lang", "count AS n"
    )
    return lookup_join(phrases_df, word_counts_df, ["lang"], col("phrase")).select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def top_collocations(collocations_df: DataFrame, n_phrases: int) -> DataFrame:
    """Return the top ``n_phrases`` per language with their ``rank``, by highest score, highest count, then byte order.

    A score histogram filters out most phrases before they are shuffled. Many can remain if scores tie, so
    they are first ranked within salted buckets, and the final ranking only sees each bucket's top rows.
    """
    score_bin = floor(LEVELS_PER_DOUBLING * log2(col("score") + 1))
    histogram_df = collocations_df.groupBy("lang", score_bin.alias("level")).count()
    n_in_higher_bins = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("level"))
    ) - col("count")
    top_bins_df = histogram_df.withColumn("n_ahead", n_in_higher_bins).filter(
        col("n_ahead") < n_phrases
    )
    cutoffs_df = top_bins_df.groupBy("lang").agg(F.min("level").alias("lowest"))
    candidates_df = lookup_join(
        collocations_df, cutoffs_df, ["lang"], col("phrase")
    ).filter(score_bin >= col("lowest"))

    order_by = [desc("score"), desc("a"), "phrase"]
    salted_df = candidates_df.withColumn(
        "lane",
        pmod(xxhash64("phrase"), lit(get_parallelism(collocations_df.sparkSession))),
    )
    bucket_top_df = first_rows(salted_df, ["lang", "lane"], order_by, n_phrases).drop(
        "lowest", "lane", "pos"
    )
    ranked_df = first_rows(bucket_top_df, ["lang"], order_by, n_phrases)
    return ranked_df.selectExpr("lang", "bigint(pos) AS rank", "* EXCEPT (lang, pos)")


def split_score(phrase_col: str, prefix_col: str, suffix_col: str) -> Column:
    """Compute a split's score from three count columns, rounded down. Exact for counts below 10**16."""
    phrase_count, prefix_count, suffix_count = (
        col(name).cast("decimal(18,0)") for name in (phrase_col, prefix_col, suffix_col)
    )
    return call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, prefix_count * suffix_count
    )


def _explode_splits(candidates_df: DataFrame) -> DataFrame:
    """Emit two rows per split point (``cut``) of each candidate (``whole``), with the ``path`` of each ``side``."""
    splits_df = candidates_df.selectExpr(
        "path AS whole", "count AS a", "explode(sequence(1, size(path) - 2)) AS cut"
    )
    prefix_expr = "slice(whole, 1, cut + 1)"
    suffix_expr = "slice(whole, 1, 1) || slice(whole, cut + 2, size(whole))"
    return splits_df.selectExpr(
        "*", f"stack(2, 'l', {prefix_expr}, 'r', {suffix_expr}) AS (side, path)"
    )
