"""Cluster and deduplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are collapsed to one representative. Representatives that share a MinHash
band become candidate pairs, which are filtered using odd sketches (Mitzenmacher, Pagh and Pham, 2014): each
MinHash sample flips one bit of a small bitmap, so the popcount of two bitmaps' XOR estimates how many
samples differ. The remaining pairs are connected into candidate groups. Full shingle sets are then shuffled
by group, and the edges are verified exactly. In a large group with few true edges, such as pages that
share a template, a prefix filter first prunes nearly all pairs.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
)

from tallyloom.llm.arrays import (
    to_binary_array,
    expand_runs,
    flatten_bytes,
    to_list_array,
    mix64,
    counts_to_offsets,
    rabin_karp,
    split_words,
)
from tallyloom.llm.frames import settled, unique_column_name, with_arrow_columns
from tallyloom.llm.linking import Linker, connected_components
from tallyloom.llm.prefix_filter import prefix_groups
from tallyloom.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from tallyloom.staging import is_staged_within, stage

SKETCHES_PER_BLOCK = 1024
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    For a pair at exactly ``percent`` similarity, LSH banding and the sketch filter each have a false negative
    rate of at most ``miss_chance``. A higher ``rows_per_band`` needs more bands but yields fewer candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 5
    sketch_bits: int = 512
    miss_chance: float = 1e-7

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def n_samples(self) -> int:
        return max(self.sketch_bits // 2, self.n_bands * self.rows_per_band)

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance (XOR popcount) between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, 1 / self.sketch_bits
        )
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias)

    def lowest_estimate(self) -> float:
        """Return the ``miss_chance`` quantile of the similarity estimate for a pair exactly at the threshold.

        Each sample on which the pair differs flips two random bits of the XOR, which gives the
        exact distribution of its popcount.
        """
        set_bit_fraction = np.linspace(0, 1, self.sketch_bits + 1)
        threshold = self.percent / 100

        def flip_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.n_samples):
            pmf = threshold * pmf + (1 - threshold) * flip_bit(flip_bit(pmf))
        return float(
            self.estimate(np.searchsorted(np.cumsum(pmf), 1 - self.miss_chance))
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    size forms a single shingle. Null texts and texts without words match nothing. Rows with a null id
    are excluded from matching, have no component and are kept. Rows that share an id are treated as
    one document with the edges of all their texts.
    """
    signatures = _compute_signatures(documents, similarity)
    components = _find_components(documents, signatures, similarity)
    return signatures.join(components, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`. For duplicate ids, keep one row whose text sorts last.

    Texts are shuffled only if there are duplicate ids, or if the set of ids to drop is too large to broadcast.
    """
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = _find_duplicate_ids(documents, similarity)
    can_broadcast = is_staged_within(duplicate_ids, MAX_BROADCAST_BYTES)
    deduplicated = docs_with_id.join(
        broadcast(duplicate_ids) if can_broadcast else duplicate_ids,
        "doc_id",
        "left_anti",
    )
    if not docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        rank_col = unique_column_name(documents, "place")
        window_spec = Window.partitionBy("doc_id").orderBy(desc("text"))
        deduplicated = (
            deduplicated.withColumn(rank_col, row_number().over(window_spec))
            .filter(col(rank_col) == 1)
            .drop(rank_col)
        )
    return documents.filter("doc_id IS NULL").unionByName(deduplicated)


@settled
def _find_duplicate_ids(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return _find_components(
        documents, _compute_signatures(documents, similarity), similarity
    ).selectExpr("node AS doc_id")


def _select_node_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint").alias("node"), "text")


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    return stage(
        with_arrow_columns(
            _select_node_texts(documents), partial(sign, similarity), schema, "text"
        ).drop("text")
    )


@settled
def _find_components(
    documents: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    digest_groups = signatures.groupBy("digest").agg(
        F.min("node").alias("node"), count("*").alias("n_copies")
    )
    # Identical sets have identical signatures, so it does not matter which row dropDuplicates keeps.
    representatives = stage(
        digest_groups.join(signatures.drop("node").dropDuplicates(["digest"]), "digest")
    )
    duplicate_roots = representatives.filter("n_copies > 1").selectExpr(
        "digest", "node AS root"
    )
    exact_duplicates = lookup_join(
        signatures.select("digest", "node"), duplicate_roots, ["digest"], col("node")
    )
    verified_edges = _verify_candidates(
        documents,
        representatives,
        _find_candidate_groups(representatives, similarity),
        similarity,
    )
    return connected_components(
        verified_edges.union(exact_duplicates.select("node", "root"))
    )


def _find_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a candidate ``group`` to each ``node`` that shares an LSH band with another node with a similar sketch."""
    members = representatives.select(
        explode("bands").alias("group"), "node", lit(1).alias("load")
    )
    sketches = representatives.selectExpr("node", "sketch AS payload")
    is_close = (
        similarity.estimate(np.arange(similarity.sketch_bits + 1))
        >= similarity.lowest_estimate()
    )
    components = Linker(
        sketches, partial(_find_close_sketches, is_close), SKETCHES_PER_BLOCK
    ).within_groups(members, _link_all_members)
    return components.union(
        components.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("root", "group")


def _link_all_members(members: DataFrame) -> DataFrame:
    """Connect all members of each group. Used for LSH buckets too large for pairwise sketch comparison."""
    min_nodes = members.groupBy("group").agg(F.min("node").alias("first"))
    return lookup_join(members, min_nodes, ["group"], col("node")).select(
        "node", "first"
    )


def _verify_candidates(
    documents: DataFrame,
    representatives: DataFrame,
    candidate_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    load = least(
        greatest("n_shingles", lit(SHINGLES_PER_BLOCK // SETS_PER_BLOCK)),
        lit(SHINGLES_PER_BLOCK),
    )
    members = stage(
        candidate_groups.join(representatives, "node").select(
            "group", "node", load.alias("load")
        )
    )
    texts = _select_node_texts(documents).join(members, "node", "left_semi")
    shingle_sets = with_arrow_columns(
        texts,
        partial(_pack_shingle_sets, similarity.shingle_words),
        "payload binary",
        "text",
    ).drop("text")
    linker = Linker(
        stage(shingle_sets.distinct()),
        partial(_find_similar_sets, similarity.percent),
        SHINGLES_PER_BLOCK,
    )
    return linker.within_groups(
        members, partial(_link_by_prefix_filter, linker, similarity.percent)
    )


def _link_by_prefix_filter(
    linker: Linker, percent: int, members: DataFrame
) -> DataFrame:
    """Compare each member with the smallest set in its `prefix_groups`, and with the rest only if still unconnected."""
    shingle_sets = stage(linker.payloads.join(members, "node", "left_semi"))
    groups = stage(prefix_groups(shingle_sets, percent))
    others = groups.filter("node != group")
    smallest_sets = shingle_sets.selectExpr(
        "node AS group", "payload AS smallest"
    ).join(others, "group", "left_semi")
    pairs = lookup_join(
        others.join(shingle_sets, "node"), smallest_sets, ["group"], col("node")
    )
    compared_pairs = with_arrow_columns(
        pairs,
        partial(_check_pair_similarity, percent),
        "is_similar boolean",
        "payload",
        "smallest",
    )
    edges = (
        compared_pairs.filter("is_similar")
        .select("node", "group")
        .union(members.select("node", "label"))
    )
    return linker.across_components(
        groups.join(members.select("node", "load"), "node"), connected_components(edges)
    )


def _build_shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    shingle_counts = np.maximum(n_words - width + 1, n_words > 0)
    row_indices, positions = expand_runs(shingle_counts)
    starts = words.offsets[row_indices] + positions
    hashes = mix64(
        rabin_karp(
            words.hashes(),
            starts,
            np.minimum(starts + width, words.offsets[row_indices + 1]),
        )
    )
    for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return (
        counts_to_offsets(
            np.bincount(row_indices[is_first_occurrence], minlength=len(texts))
        ),
        hashes[is_first_occurrence],
    )


def _pack_shingle_sets(width: int, texts: pa.Array) -> dict:
    return {"payload": to_binary_array(*_build_shingle_sets(width, texts))}


def sign(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    """Compute each text's shingle count, shingle set digest, LSH band keys and odd sketch."""
    offsets, hashes = _build_shingle_sets(similarity.shingle_words, texts)
    minhashes = _compute_minhashes(offsets, hashes, similarity.n_samples)
    n_texts = len(texts)
    n_bands = similarity.n_bands
    n_bits = similarity.sketch_bits
    bands = (
        minhashes[:, : n_bands * similarity.rows_per_band]
        .reshape(n_texts, n_bands, -1)
        .sum(axis=2)
    )
    bit_indices = (minhashes % n_bits).astype(np.int64) + n_bits * np.arange(n_texts)[
        :, None
    ]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=n_texts * n_bits).reshape(
            n_texts, n_bits
        )
        % 2
    )
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ],
        "bands": to_list_array(
            n_bands * np.arange(n_texts + 1), bands.ravel().view(np.int64)
        ),
        "sketch": [
            bitmap.tobytes() for bitmap in np.packbits(parities.astype(bool), axis=1)
        ],
    }


def _compute_minhashes(
    offsets: np.ndarray, hashes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one row of MinHash samples per set. Each hashes a permutation's index with the set's minimum under it."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    elements = hashes.astype(np.uint32) | 1
    seeds = mix64(np.arange(1, n_samples + 1, dtype=np.uint64))
    minima = np.zeros((n_samples, len(offsets) - 1), np.uint64)
    for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        minima[i, non_empty] = np.minimum.reduceat(elements * multiplier, starts)
    return mix64(minima.T + seeds)


def _find_close_sketches(
    is_close: np.ndarray, payloads: pa.Array, offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield pairs of similar sketches, comparing row ``i`` with ``i + 1``, ``i + 2``, etc., vectorized across tiles."""
    sketches = flatten_bytes(payloads)[0].reshape(len(payloads), -1)
    sketches = np.pad(sketches, [(0, 0), (0, -sketches.shape[1] % 8)]).view(np.uint64)
    rows = np.arange(len(payloads))
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    for shift in range(1, np.diff(offsets).max()):
        rows = rows[rows + shift < tile_ends[rows]]
        matched_rows = rows[
            is_close[
                np.bitwise_count(sketches[rows] ^ sketches[rows + shift]).sum(axis=1)
            ]
        ]
        yield matched_rows, matched_rows + shift


def _find_similar_sets(
    percent: int, payloads: pa.Array, offsets: np.ndarray
) -> Iterator[tuple]:
    data, set_offsets = flatten_bytes(payloads)
    hashes = data.view(np.uint64)
    set_offsets = set_offsets // 8
    for start, end in pairwise(offsets):
        sizes = np.diff(set_offsets[start : end + 1])
        overlaps = _intersection_sizes(
            hashes[set_offsets[start] : set_offsets[end]], sizes
        )
        left, right = np.nonzero(
            100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
        )
        yield start + left, start + right


def _check_pair_similarity(percent: int, payloads: pa.Array, others: pa.Array) -> dict:
    def is_similar(left: bytes, right: bytes) -> bool:
        merged = np.sort(np.frombuffer(left + right, np.uint64))
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * n_shared >= percent * (len(merged) - n_shared)

    return {
        "is_similar": list(map(is_similar, payloads.to_pylist(), others.to_pylist()))
    }


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, chunk_size: int = 4096
) -> np.ndarray:
    """Multiply the sets' incidence matrix by its transpose, using only shingles that occur in at least two sets."""
    order = np.argsort(hashes)
    set_indices = expand_runs(sizes)[0][order]
    same_as_next = np.append(np.diff(hashes[order]) == 0, False)
    same_as_previous = np.roll(same_as_next, 1)
    is_shared = same_as_next | same_as_previous
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~same_as_previous[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
