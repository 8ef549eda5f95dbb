"""Substring deduplication: remove passages that already appear in an earlier document.

Every sliding window of words gets a Rabin-Karp fingerprint. Each task first deduplicates windows
among its own documents, so a window emits one entry per block of text however often it occurs.
Entries are packed into arrays and shuffled to buckets of bounded size, where the smallest document id
for each fingerprint is the first occurrence and the others are repeats. Repeated windows are shuffled
back to their documents, packed in the same way, and merged into maximal intervals.

A second, independent fingerprint selects the bucket. Two different windows collide only if they share
a bucket and all 64 bits, so the collision probability per window stays near 1e-13 at any corpus size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallyloom.llm.arrays import (
    WordSpans,
    to_binary_array,
    split_by_size,
    expand_runs,
    to_list_array,
    mix64,
    counts_to_offsets,
    rabin_karp,
    run_offsets,
    split_words,
    to_struct_array,
    value_sizes,
)
from tallyloom.llm.frames import (
    map_batches,
    map_groups,
    settled,
    unique_column_name,
    with_arrow_columns,
)
from tallyloom.session import get_parallelism

TEXT_BYTES_PER_BLOCK = 3 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20

_BUCKET_BASE = 0xD1342543DE82EF95
_ENTRIES_SCHEMA = (
    "bucket int, are_repeats boolean, doc_ids array<bigint>, fingerprints array<bigint>"
)
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, kept_text string"


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input, and a passage that only repeats within one document is kept. Adds ``n_words``, ``n_removed``,
    ``removed`` (the maximal word intervals, zero-based and end-exclusive) and ``kept_text``, from which
    each interval is removed along with its trailing whitespace.

    A null text has no words and stays null. A row with a null id is excluded from matching and keeps
    its text. Rows with the same id are never treated as duplicates of each other.
    """
    key_col = unique_column_name(documents, "repeats_of")
    repeats_col = unique_column_name(documents, "repeats")
    repeated_windows = _find_repeated_windows(documents, window).toDF(
        key_col, repeats_col
    )
    joined = documents.join(repeated_windows, col("doc_id") == col(key_col), "left")
    return with_arrow_columns(
        joined, partial(_remove_repeats, window), _RESULT_SCHEMA, "text", repeats_col
    ).drop(key_col, repeats_col)


@settled
def _find_repeated_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return, per document id, the fingerprints of windows that also occur in a document with a smaller id."""
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_parallelism(documents.sparkSession)
    n_buckets = n_partitions * (n_bytes // (n_partitions * TEXT_BYTES_PER_BUCKET) + 1)
    entries = map_batches(
        texts, partial(_emit_window_entries, window, n_buckets), _ENTRIES_SCHEMA
    ).repartitionById(n_partitions, "bucket")
    repeats = map_groups(
        entries, "bucket", partial(_detect_repeats, n_buckets), _ENTRIES_SCHEMA
    ).repartitionById(n_partitions, "bucket")
    return map_groups(
        repeats,
        "bucket",
        _group_by_document,
        "doc_id bigint, fingerprints array<bigint>",
    )


def _locate_windows(words: WordSpans, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word index of each window."""
    row, position = expand_runs(np.maximum(np.diff(words.offsets) - window + 1, 0))
    return row, words.offsets[row] + position


def _find_first_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest document id for each entry's fingerprint, and one entry index per distinct fingerprint."""
    order = np.argsort(fingerprints)
    offsets = run_offsets(fingerprints[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], offsets[:-1]), np.diff(offsets)
    )
    return min_doc_ids, np.sort(order[offsets[:-1]])


def _emit_window_entries(
    window: int, n_buckets: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield one entry per distinct window in each block, plus the block's local repeats bucketed by document."""
    for start_row, end_row in split_by_size(
        value_sizes(batch["text"]), TEXT_BYTES_PER_BLOCK
    ):
        words = split_words(batch["text"][start_row:end_row])
        row, starts = _locate_windows(words, window)
        word_hashes = words.hashes()
        doc_ids = batch["doc_id"].to_numpy()[start_row + row]
        fingerprints = rabin_karp(word_hashes, starts, starts + window).view(np.int64)
        min_doc_ids, distinct_idx = _find_first_occurrences(fingerprints, doc_ids)
        bucket_hashes = mix64(
            rabin_karp(
                word_hashes,
                starts[distinct_idx],
                starts[distinct_idx] + window,
                _BUCKET_BASE,
            )
        )
        yield _pack_entries(
            bucket_hashes % n_buckets,
            False,
            min_doc_ids[distinct_idx],
            fingerprints[distinct_idx],
        )
        is_repeat = doc_ids > min_doc_ids
        yield _bucket_repeats_by_document(
            n_buckets, doc_ids[is_repeat], fingerprints[is_repeat]
        )


def _bucket_repeats_by_document(
    n_buckets: int, doc_ids: np.ndarray, fingerprints: np.ndarray
) -> dict:
    """Pack known repeats into buckets by the hash of their document id."""
    return _pack_entries(
        mix64(doc_ids.view(np.uint64)) % n_buckets, True, doc_ids, fingerprints
    )


def _pack_entries(
    buckets: np.ndarray,
    are_repeats: bool,
    doc_ids: np.ndarray,
    fingerprints: np.ndarray,
) -> dict:
    # A stable sort keeps each document's entries contiguous, so the ids compress well in the shuffle.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return {
        "bucket": buckets[order[offsets[:-1]]],
        "are_repeats": np.full(len(offsets) - 1, are_repeats),
        "doc_ids": to_list_array(offsets, doc_ids[order]),
        "fingerprints": to_list_array(offsets, fingerprints[order]),
    }


def _unpack_entries(
    buckets: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, fingerprints and known-repeat flags of each bucket's entries."""
    for start, end in pairwise(run_offsets(buckets["bucket"].to_numpy())):
        bucket = buckets[start:end]
        doc_ids, fingerprints = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("doc_ids", "fingerprints")
        )
        yield doc_ids, fingerprints, np.repeat(
            bucket["are_repeats"].to_numpy(), value_sizes(bucket["doc_ids"])
        )


def _detect_repeats(n_buckets: int, buckets: pa.Table) -> Iterator[dict]:
    for doc_ids, fingerprints, is_known_repeat in _unpack_entries(buckets):
        is_repeat = is_known_repeat | (
            doc_ids > _find_first_occurrences(fingerprints, doc_ids)[0]
        )
        yield _bucket_repeats_by_document(
            n_buckets, doc_ids[is_repeat], fingerprints[is_repeat]
        )


def _group_by_document(buckets: pa.Table) -> Iterator[dict]:
    for doc_ids, fingerprints, _ in _unpack_entries(buckets):
        order = np.argsort(doc_ids)
        offsets = run_offsets(doc_ids[order])
        yield {
            "doc_id": doc_ids[order[offsets[:-1]]],
            "fingerprints": to_list_array(offsets, fingerprints[order]),
        }


def _remove_repeats(window: int, texts: pa.Array, repeats: pa.ListArray) -> dict:
    words = split_words(texts)
    row, starts = _locate_windows(words, window)
    repeat_row, _ = expand_runs(value_sizes(repeats))
    repeat_keys = repeats.flatten().to_numpy().view(np.uint64) + mix64(
        repeat_row.view(np.uint64)
    )
    window_keys = rabin_karp(words.hashes(), starts, starts + window) + mix64(
        row.view(np.uint64)
    )
    is_repeat = pc.is_in(window_keys, pa.array(repeat_keys)).to_numpy(
        zero_copy_only=False
    )
    row, starts, ends = _merge_windows(row[is_repeat], starts[is_repeat], window)
    intervals = to_struct_array(
        start=starts - words.offsets[row], end=ends - words.offsets[row]
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row, ends - starts, len(texts)).astype(np.int64),
        "removed": to_list_array(
            np.searchsorted(row, np.arange(len(texts) + 1)), intervals
        ),
        "kept_text": pc.if_else(
            texts.is_valid(),
            _remove_intervals(words, row, starts, ends).view(pa.large_string()),
            None,
        ),
    }


def _merge_windows(
    row: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows of the same text into intervals."""
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (row[1:] != row[:-1]) | (starts[1:] > starts[:-1] + window)
    return (
        row[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window,
    )


def _remove_intervals(
    words: WordSpans, row: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    separators = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], separators[row]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[separators] = False
    n_removed_bytes = np.bincount(row, byte_ends - byte_starts, len(separators)).astype(
        np.int64
    )
    return to_binary_array(
        counts_to_offsets(np.diff(words.text_offsets) - 1 - n_removed_bytes),
        words.data[keep_mask],
    )
