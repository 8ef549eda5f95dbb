"""Detect license notices in documents using only native Spark expressions.

Texts and templates are tokenized into two-word shingles, ignoring case and punctuation. Templates are
bucketed into power-of-two size classes. For each class, a text is split into overlapping windows so that
any notice of that size fits entirely within one window. MinHash LSH retrieves candidate templates for each
window, and exact containment (the fraction of the template's shingles in the window) verifies the match.
Related licenses can differ by a single word, so a template may also mark a required phrase that must
appear in full.

Windows with too few of their class's shingles to match any template are filtered out before MinHashing,
so text without notices costs a single pass and no shuffle.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyloom.functions.columns import typed_literal, let
from tallyloom.llm.frames import row_key
from tallyloom.llm.license_notices import EXTENDED_BY, NOTICES
from tallyloom.operators.joins import lookup_join
from tallyloom.staging import stage

# Words allowed for each "..." in a template, and the maximum distance in words to a stricter license's clause.
GAP_WORDS = 8
EXTENSION_WORDS = 200


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. A match at exactly ``percent`` containment is missed with probability at most ``miss_chance``."""

    percent: int = 80
    rows_per_band: int = 2
    miss_chance: float = 1e-4

    def n_needed(self, n_shingles: int) -> int:
        return math.ceil(self.percent * n_shingles / 100)

    def n_bands(self, n_shingles: int, window_size: int) -> int:
        """Return the band count needed at the lowest Jaccard similarity between a template and a matching window."""
        min_overlap = self.n_needed(n_shingles)
        min_jaccard = min_overlap / (window_size + n_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_chance) / math.log(1 - min_jaccard**self.rows_per_band)
        )


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` and their supporting ``matches`` for each input row.

    Each match holds the template's ``license``, its highest ``containment`` in the text, and the ``start``
    and ``end`` word offsets (zero-based, end-exclusive) of the first span with that score. When several
    required phrases start at the same word, only the longest is kept, so version 2.1 does not also match
    version 2. Overlapping matches of the same license, or of templates without a required phrase, are ranked
    by containment and then by shingle count; only the top matches are kept, including ties. A license is
    dropped when it is followed by the clause of a stricter license listed in `EXTENDED_BY`.

    Null and empty texts have no license, and templates shorter than two words never match. Each row is
    scanned independently, even if its id is null or duplicated.
    """
    templates = _build_templates(documents.sparkSession, notices)
    classes = (
        templates.groupBy("stride")
        .agg(
            F.min(size("wanted")).alias("fewest"),
            array_distinct(flatten(collect_list("wanted"))).alias("known"),
        )
        .collect()
    )
    if not classes:
        raise ValueError("No notice has two words.")
    band_keys = _band_keys(
        {
            size_class.stride: banding.n_bands(size_class.fewest, 3 * size_class.stride)
            for size_class in classes
        },
        banding,
    )
    keyed_docs = documents.select("doc_id", "text").withColumn("row", row_key())

    windows = keyed_docs.select(
        "row",
        inline(
            let(
                _extract_shingles(col("text")),
                partial(_candidate_windows, classes, banding),
            )
        ),
    )
    lsh_index = templates.withColumnRenamed("wanted", "shingles").select(
        "template", explode(band_keys).alias("band")
    )
    band_matches = lookup_join(
        windows.withColumn("band", explode(band_keys)), lsh_index, ["band"], col("row")
    )
    candidates = band_matches.select("row", "first", "shingles", "template").distinct()
    candidate_pairs = lookup_join(candidates, templates, ["template"], col("row"))
    best_matches = _select_best_matches(candidate_pairs, banding.percent)
    matches = coalesce("matches", array())
    return keyed_docs.join(best_matches, "row", "left").select(
        "doc_id",
        array_sort(array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each notice's distinct shingles and size-class stride. A notice fits in two strides; a window spans three."""
    records = [
        {
            "license": name,
            "runs": text.split("..."),
            "mark": re.search(r"(?s)\{.*\}|\Z", text)[0],
        }
        for name, texts in notices.items()
        for text in texts
    ]
    records_with_ids = [
        notice | {"template": template_id} for template_id, notice in enumerate(records)
    ]
    templates = spark.range(1, numPartitions=1).select(
        inline(
            typed_literal(
                records_with_ids,
                "array<struct<template int, license string, runs array<string>, mark string>>",
            )
        )
    )
    shingles = flatten(transform("runs", _extract_shingles))
    shingled = templates.withColumns(
        {"shingles": shingles, "mark": _extract_shingles(col("mark"))}
    )
    length_expr = f"size(shingles) + {GAP_WORDS} * (size(runs) - 1)"
    return stage(
        shingled.filter("size(shingles) > 0").selectExpr(
            "template",
            "license",
            "mark",
            "array_distinct(shingles) AS wanted",
            f"shiftleft(1, greatest(length(bin({length_expr} - 1)) - 1, 0)) AS stride",
        )
    )


def _extract_shingles(text: Column) -> Column:
    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, greatest(size(words) - 1, lit(0)))
        return transform(next_words, lambda word, i: xxhash64(words[i], word))

    return let(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0),
        hash_bigrams,
    )


def _candidate_windows(
    classes: Sequence[Row], banding: LshConfig, shingles: Column
) -> Column:
    """Return each size class's windows that contain enough of its shingles to match its smallest template."""

    def filter_hits(positions: Column, vocabulary: Iterable[int]) -> Column:
        return F.filter(
            positions, lambda pos: get(shingles, pos).isin(sorted(vocabulary))
        )

    def build_class_windows(size_class: Row, class_hits: Column) -> Column:
        stride = size_class.stride
        width = 3 * size_class.stride

        def find_window_starts(pos: Column, i: Column) -> Column:
            starts = array(
                *(pos - pos % stride - offset for offset in range(0, width, stride))
            )
            last_required_hit = get(
                class_hits, i + banding.n_needed(size_class.fewest) - 1
            )
            return F.filter(
                starts, lambda start: (start >= 0) & (last_required_hit < start + width)
            )

        return transform(
            array_distinct(flatten(transform(class_hits, find_window_starts))),
            lambda start: struct(
                lit(stride).alias("stride"),
                start.alias("first"),
                F.slice(shingles, start + 1, width).alias("shingles"),
            ),
        )

    def build_all_windows(all_hits: Column) -> Column:
        return concat(
            *(
                let(
                    filter_hits(all_hits, size_class.known),
                    partial(build_class_windows, size_class),
                )
                for size_class in classes
            )
        )

    template_shingles = {
        shingle for size_class in classes for shingle in size_class.known
    }
    return let(
        filter_hits(sequence(lit(0), size(shingles)), template_shingles),
        build_all_windows,
    )


def _band_keys(n_bands_by_stride: dict[int, int], banding: LshConfig) -> Column:
    """Return the LSH band keys for a row's ``shingles``. The number of bands depends on its ``stride``."""
    n_bands_expr = f"CASE stride {' '.join(f'WHEN {stride} THEN {n}' for stride, n in n_bands_by_stride.items())} END"
    minhash_exprs = ", ".join(
        f"array_min(transform(shingles, shingle -> xxhash64(shingle, band * {banding.rows_per_band} + {row})))"
        for row in range(banding.rows_per_band)
    )
    return expr(
        f"transform(sequence(1, {n_bands_expr}), band -> xxhash64(stride, band, {minhash_exprs}))"
    )


def _select_best_matches(candidate_pairs: DataFrame, percent: int) -> DataFrame:
    """Return each template's best window per document, dropping those below the threshold or superseded by another."""
    positions_expr = "filter(sequence(0, size(shingles) - 1), at -> array_contains(wanted, shingles[at]))"
    verified = candidate_pairs.withColumn(
        "n_shared", size(array_intersect("wanted", "shingles"))
    ).filter(f"100 * n_shared >= {percent} * size(wanted)")
    scored = _filter_by_required_phrase(
        verified.withColumn("places", expr(positions_expr))
    ).selectExpr(
        "row",
        "template",
        """struct(-n_shared / size(wanted) AS shortfall, -n_shared AS fewer, first + array_min(places) AS start,
            first + array_max(places) + 2 AS end, license, size(mark) > 0 AS is_marked) AS ranked""",
    )
    best_per_template = scored.groupBy("row", "template").agg(
        F.min("ranked").alias("ranked")
    )
    is_outranked = """exists(all_ranked, other -> other.start < own.end AND own.start < other.end
        AND (other.license = own.license OR NOT own.is_marked)
        AND (other.shortfall, other.fewer) < (own.shortfall, own.fewer))"""
    is_extended = f"""exists(all_ranked, other -> other.start - own.start BETWEEN 0 AND {EXTENSION_WORDS}
        AND array_contains(stricter[own.license], other.license) IS TRUE)"""
    match_expr = "struct(own.start AS start, own.end AS end, own.license AS license, -own.shortfall AS containment)"
    retained_expr = (
        f"filter(all_ranked, own -> NOT {is_outranked} AND NOT {is_extended})"
    )
    doc_matches = best_per_template.groupBy("row").agg(
        collect_list("ranked").alias("all_ranked")
    )
    doc_matches = doc_matches.withColumn(
        "stricter", typed_literal(EXTENDED_BY, "map<string, array<string>>")
    )
    return doc_matches.selectExpr(
        "row", f"array_sort(transform({retained_expr}, own -> {match_expr})) AS matches"
    )


def _filter_by_required_phrase(matches: DataFrame) -> DataFrame:
    """Keep matches that have no required phrase, or whose phrase is present and is the longest at its position."""
    phrase_starts_expr = "filter(places, at -> size(mark) > 0 AND slice(shingles, at + 1, size(mark)) = mark)"
    exploded = matches.selectExpr(
        "*", f"explode_outer({phrase_starts_expr}) AS mark_start"
    )
    valid_matches = exploded.filter("size(mark) = 0 OR mark_start IS NOT NULL")
    max_phrase_length = F.max(size("mark")).over(
        Window.partitionBy("row", expr("first + mark_start"))
    )
    return valid_matches.withColumn("longest", max_phrase_length).filter(
        "size(mark) = longest"
    )
