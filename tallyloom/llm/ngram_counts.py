"""Compute exact n-gram counts for a corpus, stored as one count transducer per prefix range.

An n-gram is encoded as a path: its language followed by its words. The language-only path therefore holds
that language's total word count. Each task sorts the n-grams of each text shard and builds one transducer
per range; the transducers for a range are then merged by summing their weights. Range boundaries can fall
anywhere, even among n-grams that start with the same very frequent word, and counts are pre-aggregated so
that a shard shuffles each distinct n-gram only once.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallyloom.llm.arrays import (
    to_binary_array,
    expand_runs,
    to_list_array,
    mix64,
    counts_to_offsets,
    run_offsets,
    find_true_runs,
    value_sizes,
)
from tallyloom.llm.automata import (
    END,
    CountTransducer,
    Ngrams,
    hash_symbols,
    build_symbol_table,
)
from tallyloom.llm.frames import (
    map_batches,
    map_groups,
    map_partitions,
    with_arrow_columns,
)
from tallyloom.operators.joins import SALT_BUCKETS_PER_SLOT, lookup_join
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

# N-grams never span a break character. Blanks only separate words.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

TEXT_PER_SHARD = 3 << 20
TEXT_PER_RANGE = 6 << 20
RANGES_PER_TASK = 2
LOOKUPS_PER_LANE = 200_000

# Maximum number of transducers to split n-grams into per pass, to avoid tiny ones. More ranges need more passes.
FAN_OUT = 256

_KEY_BITS = 52
_STEPS_BETWEEN_KEYS = 1 << 10
_KEYS_PER_RANGE = 256
_NGRAMS_PER_KEY = 8
_TEXT_PER_KEY = 256
_TEXT_PER_SLICE = 2048
_TRANSDUCERS_SCHEMA = "range_no bigint, transducer binary"


@dataclass(frozen=True)
class PrefixRangePartitioner:
    """Partition paths into ``n_ranges`` ranges of roughly equal size by interpolating between sampled ``keys``."""

    keys: np.ndarray
    n_ranges: int

    def of(self, ngrams: Ngrams) -> np.ndarray:
        keys = _sort_keys(ngrams)
        lower_idx = np.searchsorted(self.keys, keys, side="right") - 1
        steps = (
            (keys - self.keys[lower_idx])
            * _STEPS_BETWEEN_KEYS
            // (self.keys[lower_idx + 1] - self.keys[lower_idx])
        )
        return (
            (lower_idx * _STEPS_BETWEEN_KEYS + steps)
            * self.n_ranges
            // ((len(self.keys) - 1) * _STEPS_BETWEEN_KEYS)
        )


@dataclass(frozen=True)
class NgramCounts:
    """Range-partitioned n-gram counts. Each row of ``transducers`` holds a ``range_no`` and its serialized ``transducer``."""

    max_words: int
    ranges: PrefixRangePartitioner
    transducers: DataFrame

    def listing(self) -> DataFrame:
        """Return one row per n-gram, with its ``path`` (an array of byte strings) and ``count``."""
        return map_batches(
            self.transducers, _unpack_transducers, "path array<binary>, count bigint"
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add a ``count`` column for each row's ``path``, or 0 if it is not found.

        Counts come from composing an acceptor of the paths with their range's transducer. To handle skew,
        lookups are salted, and a hot range's transducer is replicated to as many salt buckets (``lane``) as needed.
        """
        ranges, depth = self.ranges, self.max_words + 1

        def assign_ranges(paths: pa.ListArray) -> dict:
            return {"range_no": ranges.of(_symbols_to_ngrams(paths, depth))}

        def append_counts(queries: pa.Table, range_transducers: pa.Table) -> pa.Table:
            query_ngrams = _symbols_to_ngrams(queries["path"].combine_chunks(), depth)
            counts = np.zeros(len(queries), np.int64)
            for serialized in range_transducers["transducer"].to_pylist():
                counts += _lookup_counts(
                    query_ngrams, CountTransducer.from_bytes(serialized)
                )
            return queries.drop_columns(cogroup_keys).append_column(
                "count", pa.array(counts)
            )

        cogroup_keys = ["range_no", "lane"]
        salt = xxhash64(*rows.columns)
        keyed_rows = stage(
            with_arrow_columns(rows, assign_ranges, "range_no bigint", "path")
        )
        target_bucket_size = (
            keyed_rows.count()
            // (SALT_BUCKETS_PER_SLOT * get_parallelism(rows.sparkSession))
            + 1
        )
        n_salt_buckets = ceil(count("*") / min(target_bucket_size, LOOKUPS_PER_LANE))
        bucket_counts = stage(
            keyed_rows.groupBy("range_no").agg(n_salt_buckets.alias("n_lanes"))
        )
        salted = lookup_join(keyed_rows, bucket_counts, ["range_no"], salt).withColumn(
            "lane", pmod(salt, "n_lanes")
        )
        replicated = self.transducers.join(bucket_counts, "range_no").selectExpr(
            "*", "explode(sequence(0L, n_lanes - 1)) AS lane"
        )
        schema = (
            keyed_rows.drop("range_no")
            .withColumn("count", lit(None).cast("bigint"))
            .schema
        )
        return (
            salted.drop("n_lanes")
            .groupBy(cogroup_keys)
            .cogroup(replicated.groupBy(cogroup_keys))
            .applyInArrow(append_counts, schema)
        )


def count_ngrams(
    texts: DataFrame, max_words: int, min_count: int = 1, sample_size: int = 1 << 20
) -> NgramCounts:
    """Count n-grams of up to ``max_words`` words. The ``lang`` and ``text`` columns must be non-null.

    Only A-Z is lowercased, and n-grams with a total count below ``min_count`` are dropped. Range boundaries
    are estimated from a sample of at most ``sample_size`` n-grams; sampling does not affect the counts.
    """
    texts = texts.select(col("lang").cast("binary"), col("text").cast("binary"))
    ranges = _build_range_partitioner(texts, max_words, sample_size)
    n_tasks = max(
        get_parallelism(texts.sparkSession),
        math.ceil(ranges.n_ranges / RANGES_PER_TASK),
    )

    def shuffle_by_range(partial_counts: DataFrame, width: int) -> DataFrame:
        """Spread transducers spanning ``width`` ranges over ``width`` groups, so each has about one range's work."""
        group_key = col("range_no") + spark_partition_id() % width
        return partial_counts.withColumn("range_no", group_key).repartitionById(
            n_tasks, expr(f"int(range_no % {n_tasks})")
        )

    width = math.ceil(ranges.n_ranges / FAN_OUT)
    groups = shuffle_by_range(
        map_partitions(
            texts,
            partial(_partition_shards, max_words, ranges, width),
            _TRANSDUCERS_SCHEMA,
        ),
        width,
    )
    while width > 1:
        width = math.ceil(width / FAN_OUT)
        groups = shuffle_by_range(
            map_groups(
                groups,
                "range_no",
                partial(_merge_and_repartition, ranges, width),
                _TRANSDUCERS_SCHEMA,
            ),
            width,
        )
    totals = map_groups(
        groups, "range_no", partial(_merge_final_counts, min_count), _TRANSDUCERS_SCHEMA
    )
    return NgramCounts(max_words, ranges, stage(totals))


class _TextChunk(NamedTuple):
    """A chunk of text. Only n-grams that start in the first ``n_own`` bytes are counted for this chunk."""

    lang: bytes
    text: bytes
    n_own: int


def _build_range_partitioner(
    texts: DataFrame, max_words: int, sample_size: int
) -> PrefixRangePartitioner:
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    n_ranges = max(
        get_parallelism(texts.sparkSession), math.ceil(n_bytes / TEXT_PER_RANGE)
    )
    n_keys = min(_KEYS_PER_RANGE * n_ranges, sample_size)

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for keys in map(_sort_keys, _iter_shard_ngrams(max_words, batches)):
            yield {"key": keys[mix64(keys.view(np.uint64)) % _NGRAMS_PER_KEY == 0]}

    # Sample fixed-size slices rather than whole texts, so that very large texts are weighted by their size.
    slices_expr = f"transform(sequence(0, length(text), {_TEXT_PER_SLICE}), at -> substr(text, at + 1, {_TEXT_PER_SLICE}))"
    slices = texts.selectExpr("lang", f"explode({slices_expr}) AS text")
    sampled_keys = map_partitions(
        slices.sample(min(n_keys * _TEXT_PER_KEY / n_bytes, 1.0), seed=0),
        sample_keys,
        "key bigint",
    )
    keys = (
        sampled_keys.distinct()
        .orderBy(xxhash64("key"))
        .limit(n_keys)
        .toArrow()["key"]
        .to_numpy()
    )
    return PrefixRangePartitioner(np.union1d(keys, [0, 1 << _KEY_BITS]), n_ranges)


def _sort_keys(ngrams: Ngrams) -> np.ndarray:
    """Pack the leading bits of each path's symbol hashes into an integer, so a prefix maps to a contiguous key range."""
    bits_per_symbol = _KEY_BITS // len(ngrams.paths)
    digits = np.append(
        END, (hash_symbols(ngrams.symbols) >> (64 - bits_per_symbol)).astype(np.int64)
    )
    keys = np.zeros(len(ngrams.counts), np.int64)
    for labels in ngrams.paths:
        keys = keys << bits_per_symbol | digits.take(labels)
    return keys


def _iter_shard_ngrams(
    max_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Ngrams]:
    """Split a partition's texts into shards and yield the sorted n-grams of each."""
    chunks, n_bytes = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for chunk in _split_into_chunks(lang, text, max_words):
                chunks.append(chunk)
                n_bytes += chunk.n_own + 1
                if n_bytes >= TEXT_PER_SHARD:
                    yield _build_sorted_ngrams(chunks, max_words)
                    chunks, n_bytes = [], 0
    if chunks:
        yield _build_sorted_ngrams(chunks, max_words)


def _split_into_chunks(
    lang: bytes, text: bytes, max_words: int
) -> Iterator[_TextChunk]:
    """Split a long text at word boundaries. Each chunk overlaps the next by enough words to complete its last n-grams."""
    start, chunk_size = 0, TEXT_PER_SHARD // 4
    while len(text) - start > chunk_size:
        word_pattern = b"[^%s]*+" % re.escape(BREAKS + BLANKS)
        tail_match = re.compile(
            b"(%s)(?:[%s]++%s){0,%d}"
            % (word_pattern, BLANKS, word_pattern, max_words - 1)
        ).match(text, start + chunk_size)
        yield _TextChunk(
            lang, text[start : tail_match.end()], tail_match.end(1) - start
        )
        start = tail_match.end(1)
    if start < len(text):
        yield _TextChunk(lang, text[start:], len(text) - start)


def _build_sorted_ngrams(chunks: list[_TextChunk], max_words: int) -> Ngrams:
    """Sort the longest n-gram starting at each word, then count each prefix by summing the run that shares it."""
    symbols, paths, counts = _extract_longest_ngrams(chunks, max_words).summed()[0]
    is_new_prefix = np.logical_or.accumulate(np.diff(paths, prepend=-1) != 0)
    totals = np.zeros(paths.shape, np.int64)
    for depth, run_starts in enumerate(map(np.flatnonzero, is_new_prefix)):
        totals[depth, run_starts] = np.add.reduceat(counts, run_starts)
    path_indices, depth = np.nonzero((is_new_prefix & (paths != END)).T)
    prefixes = np.where(
        np.arange(len(paths))[:, None] <= depth, paths.take(path_indices, axis=1), END
    )
    return Ngrams(symbols, prefixes, totals[depth, path_indices])


def _extract_longest_ngrams(chunks: list[_TextChunk], max_words: int) -> Ngrams:
    langs, texts, n_owned_bytes = zip(*chunks)
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    offsets = counts_to_offsets([len(text) + 1 for text in texts])
    is_break, is_blank = (
        np.isin(np.arange(256), list(delimiters))[data]
        for delimiters in (BREAKS, BLANKS)
    )
    in_word = ~(is_break | is_blank)
    starts, ends = find_true_runs(in_word)
    words = to_binary_array(counts_to_offsets(ends - starts), data[in_word])
    symbols, labels = build_symbol_table(
        pa.concat_arrays([words, pa.array(langs, words.type)])
    )

    chunk_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    segment_ids = np.append(
        np.searchsorted(np.flatnonzero(is_break), starts), np.full(max_words, -1)
    )
    ngram_starts = np.flatnonzero(starts < (offsets[:-1] + n_owned_bytes)[chunk_ids])
    positions = (ngram_starts + i for i in range(max_words))
    word_labels = (
        np.where(
            segment_ids[pos] == segment_ids[ngram_starts],
            labels.take(pos, mode="clip"),
            END,
        )
        for pos in positions
    )
    return Ngrams(
        symbols,
        np.stack([labels[len(words) + chunk_ids[ngram_starts]], *word_labels]),
        np.ones(len(ngram_starts), np.int64),
    )


def _partition_ngrams(
    ngrams: Ngrams, ranges: PrefixRangePartitioner, width: int
) -> dict:
    """Build one transducer per ``width`` consecutive ranges of sorted n-grams, keyed by the first range's number."""
    serialized = {
        group_id: CountTransducer.of_sorted(subset).to_bytes()
        for group_id, subset in ngrams.split(ranges.of(ngrams) // width)
    }
    return {
        "range_no": [group_id * width for group_id in serialized],
        "transducer": list(serialized.values()),
    }


def _partition_shards(
    max_words: int,
    ranges: PrefixRangePartitioner,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict]:
    return (
        _partition_ngrams(ngrams, ranges, width)
        for ngrams in _iter_shard_ngrams(max_words, batches)
    )


def _merge_and_repartition(
    ranges: PrefixRangePartitioner, width: int, groups: pa.Table
) -> Iterator[dict]:
    return (
        _partition_ngrams(merged.ngrams().summed()[0], ranges, width)
        for _, merged in _merge_by_range(groups)
    )


def _merge_final_counts(min_count: int, groups: pa.Table) -> Iterator[dict]:
    return (
        {"range_no": [range_id], "transducer": [merged.to_bytes()]}
        for range_id, merged in _merge_by_range(groups, min_count)
    )


def _merge_by_range(
    groups: pa.Table, min_count: int = 1
) -> Iterator[tuple[int, CountTransducer]]:
    range_ids = groups["range_no"].to_numpy()
    for start, end in pairwise(run_offsets(range_ids)):
        transducers = [
            CountTransducer.from_bytes(serialized)
            for serialized in groups["transducer"][start:end].to_pylist()
        ]
        yield range_ids[start], CountTransducer.union(transducers, min_count)


def _unpack_transducers(transducers: pa.RecordBatch) -> Iterator[dict]:
    for serialized in transducers["transducer"].to_pylist():
        symbols, paths, counts = CountTransducer.from_bytes(serialized).ngrams()
        is_symbol = paths.T != END
        path_symbols = symbols.take(paths.T[is_symbol] - 1)
        yield {
            "path": to_list_array(
                counts_to_offsets(is_symbol.sum(axis=1)), path_symbols
            ),
            "count": counts,
        }


def _symbols_to_ngrams(symbol_lists: pa.ListArray, depth: int) -> Ngrams:
    """Encode lists of symbols as n-grams with zero counts."""
    symbols, labels = build_symbol_table(symbol_lists.flatten())
    paths = np.full((depth, len(symbol_lists)), END, np.int32)
    paths.T[expand_runs(value_sizes(symbol_lists))] = labels
    return Ngrams(symbols, paths, np.zeros(len(symbol_lists), np.int64))


def _lookup_counts(query_ngrams: Ngrams, transducer: CountTransducer) -> np.ndarray:
    distinct, inverse_indices = query_ngrams.summed()
    acceptor = CountTransducer.of_sorted(
        distinct._replace(counts=np.ones_like(distinct.counts))
    )
    matched = acceptor.compose(transducer).ngrams()
    merged = Ngrams(
        query_ngrams.symbols,
        np.hstack([distinct.paths, matched.paths]),
        np.append(distinct.counts, matched.counts),
    )
    return merged.summed()[0].counts[inverse_indices]
