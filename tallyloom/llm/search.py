"""Exact top-k inner product search over a pivot-distance index.

Vectors are scaled by the largest norm and given an extra coordinate that lifts them onto the unit
sphere. There a higher inner product means a smaller distance, so the triangle inequality applies.
Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors form its
*cell*, and a contiguous key range within a cell is an annulus. The sorted keys are split into shards,
and cells that share shards form a shard group, identified by the ``district`` column.

Two lower bounds apply to the distance between a query and an annulus: the difference between their
distances to the pivot, and the query's distance to the hyperplane bisecting that pivot and the query's
nearest pivot. A query probes its nearest cell, then the next few, then all remaining cells. The matches
found so far limit the search radius of each later round, and an annulus is pruned unless both bounds
are within that radius. No pair is scored twice.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tallyloom.llm.arrays import (
    expand_runs,
    to_list_array,
    counts_to_offsets,
    run_offsets,
)
from tallyloom.llm.frames import map_batches, with_arrow_columns
from tallyloom.llm.vectors import to_matrix
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import first_rows
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

VECTORS_PER_SHARD = 2048
VECTORS_PER_ANNULUS = 128
QUERIES_PER_BLOCK = 512
SAMPLES_PER_PIVOT = 24

# Exclusive end rank of each search round except the last, with a query's cells ranked nearest first.
ROUND_ENDS = (1, 8)

# Tolerance applied to every bound, well above the rounding error of distances on the unit sphere.
_EPSILON = 1e-6

# Sort key = pivot index * _CELL_WIDTH + distance. The width exceeds any possible distance.
_CELL_WIDTH = 4
_SHARDS_SCHEMA = "district int, low double, high double, ids binary, pivots binary, distances binary, vectors binary"
_QUERY_BATCHES_SCHEMA = """district int, near double, far double, first_pivot int,
    query_ids binary, floors binary, bounds binary, queries binary"""
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Sphere:
    """The mapping of indexed vectors onto the unit sphere, and the pivots on that sphere."""

    largest_norm: float
    pivots: np.ndarray

    @property
    def n_dimensions(self) -> int:
        return self.pivots.shape[1] - 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def vector_distances(self, vectors: np.ndarray) -> np.ndarray:
        return _chord_distance(self.lift(vectors) @ self.pivots.T)

    def query_distances(
        self, queries: np.ndarray, pivot: int | slice = slice(None)
    ) -> np.ndarray:
        return _chord_distance(
            queries / _safe_norms(queries)[:, None] @ self.pivots[pivot, :-1].T
        )

    def radii(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the largest distance at which a vector can meet its score threshold in ``floors``."""
        return (
            _chord_distance(floors / (self.largest_norm * _safe_norms(queries)))
            + _EPSILON
        )


@dataclass(frozen=True)
class Cells:
    """Each pivot's minimum and maximum vector distance, and its shard group. Empty cells have an infinite minimum."""

    inner: np.ndarray
    outer: np.ndarray
    districts: np.ndarray

    def bounds(self, sphere: Sphere, distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to each cell, given the query-to-pivot ``distances``."""
        pivot_gaps = (
            _chord_distance(sphere.pivots[distances.argmin(axis=1)] @ sphere.pivots.T)
            + _EPSILON
        )
        hyperplane_bounds = (
            distances**2 - distances.min(axis=1, keepdims=True) ** 2
        ) / (2 * pivot_gaps)
        return np.maximum(
            hyperplane_bounds,
            np.maximum(self.inner - distances, distances - self.outer),
        )


@dataclass(frozen=True)
class VectorIndex:
    sphere: Sphere
    cells: Cells
    shards: DataFrame


def build_index(
    vectors: DataFrame, max_pivots: int = 4096, sample_size: int = 65_536
) -> VectorIndex:
    """Index all rows of ``vec_id`` and ``vector`` (an integer array), using about sqrt(row count) pivots.

    Only the pivots are fitted on a sample, of at most ``sample_size`` rows; they affect speed but never
    the result. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate ids are deduplicated by keeping the greatest vector.
    """
    vectors = stage(_clean_vectors(vectors))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, n_dimensions, max_squared_norm = vectors.agg(
        count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    n_pivots = min(max_pivots, math.isqrt(n_rows))
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(min(SAMPLES_PER_PIVOT * n_pivots, sample_size))
        .toArrow()
    )
    points = to_matrix(sample["vector"].combine_chunks(), n_dimensions or 1)
    sphere = _fit_spherical_kmeans(points, math.sqrt(max_squared_norm or 1), n_pivots)

    keyed_df = stage(
        with_arrow_columns(
            vectors, partial(_keys, sphere), "pivot int, distance double", "vector"
        )
    )
    cells = _cells(keyed_df, len(sphere.pivots))
    sort_cols = ["pivot", "distance", "vec_id"]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    shards = map_batches(
        sorted_df, partial(_build_shards, sphere, cells), _SHARDS_SCHEMA
    )
    return VectorIndex(
        sphere, cells, stage(shards.withColumn("shard", monotonically_increasing_id()))
    )


def search_top_k(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` are cleaned as in `build_index`. A query never matches the vector with its own id, and
    ties go to the smaller id. Scores are exact, and are clamped to the 64-bit integer range.
    """
    nearest_cells_df = with_arrow_columns(
        _clean_vectors(queries),
        partial(_find_nearest_cells, index.sphere),
        "nearest array<int>",
        "vector",
    )
    queries = stage(nearest_cells_df.withColumnRenamed("vec_id", "query_id"))
    top_k_df = queries.limit(0).selectExpr(
        "query_id", "0L AS vec_id", "0L AS score", "0 AS pos"
    )
    for start, end in pairwise((0, *ROUND_ENDS, math.inf)):
        thresholds = top_k_df.filter(col("pos") == k).selectExpr(
            "query_id", "double(score) AS floor"
        )
        matches = _search_cell_range(
            index,
            queries.join(thresholds, "query_id", "left").fillna(-math.inf, ["floor"]),
            k,
            start,
            end,
        )
        top_k_df = stage(
            first_rows(
                top_k_df.drop("pos").union(matches),
                ["query_id"],
                [desc("score"), "vec_id"],
                k,
            )
        )
    return top_k_df.selectExpr("query_id", "pos AS rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _fit_spherical_kmeans(
    sample: np.ndarray, largest_norm: float, n_pivots: int, n_iterations: int = 8
) -> Sphere:
    """Fit pivots with spherical k-means. An empty index gets a single pivot at the sphere's pole."""
    default_sphere = Sphere(
        largest_norm, np.eye(1, sample.shape[1] + 1, sample.shape[1])
    )
    if n_pivots == 0:
        return default_sphere
    points = default_sphere.lift(sample)
    pivots = points[:n_pivots]
    for _ in range(n_iterations):
        sums = pivots * _EPSILON
        for block in np.array_split(points, math.ceil(len(points) / VECTORS_PER_SHARD)):
            np.add.at(sums, (block @ pivots.T).argmax(axis=1), block)
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return Sphere(largest_norm, pivots)


def _split_into_blocks(vectors: pa.ListArray, sphere: Sphere) -> list[np.ndarray]:
    """Split vectors into row blocks to limit the size of each vector-to-pivot distance matrix."""
    return np.array_split(
        to_matrix(vectors, sphere.n_dimensions),
        math.ceil(len(vectors) / QUERIES_PER_BLOCK),
    )


def _keys(sphere: Sphere, vectors: pa.ListArray) -> dict:
    distance_blocks = map(sphere.vector_distances, _split_into_blocks(vectors, sphere))
    pivots, distances = zip(
        *((block.argmin(axis=1), block.min(axis=1)) for block in distance_blocks)
    )
    return {"pivot": np.concatenate(pivots), "distance": np.concatenate(distances)}


def _find_nearest_cells(sphere: Sphere, queries: pa.ListArray) -> dict:
    rankings = (
        sphere.query_distances(block).argsort(axis=1)
        for block in _split_into_blocks(queries, sphere)
    )
    nearest = np.vstack([order[:, : ROUND_ENDS[-1]].copy() for order in rankings])
    return {
        "nearest": to_list_array(
            nearest.shape[1] * np.arange(len(nearest) + 1), nearest.ravel()
        )
    }


def _cells(keyed_df: DataFrame, n_pivots: int) -> Cells:
    sizes = np.zeros(n_pivots, np.int64)
    min_distances = np.full(n_pivots, np.inf)
    max_distances = np.zeros(n_pivots)
    for pivot, *stats in (
        keyed_df.groupBy("pivot")
        .agg(count("*"), F.min("distance"), F.max("distance"))
        .collect()
    ):
        sizes[pivot], min_distances[pivot], max_distances[pivot] = stats
    return Cells(
        min_distances, max_distances, counts_to_offsets(sizes)[:-1] // VECTORS_PER_SHARD
    )


def _iter_run_slices(values: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield a slice for each run of equal values, splitting runs longer than ``max_size``."""
    for run_start, run_end in pairwise(run_offsets(values)):
        yield from (
            slice(start, min(start + max_size, run_end))
            for start in range(run_start, run_end, max_size)
        )


def _build_shards(
    sphere: Sphere, cells: Cells, batch: pa.RecordBatch
) -> Iterator[dict]:
    ids, pivots, distances = (
        batch[name].to_numpy() for name in ("vec_id", "pivot", "distance")
    )
    keys = _CELL_WIDTH * pivots + distances
    shard_groups = cells.districts[pivots]
    vectors = to_matrix(batch["vector"], sphere.n_dimensions)
    payload = {"ids": ids, "pivots": pivots, "distances": distances, "vectors": vectors}
    for rows in _iter_run_slices(shard_groups, VECTORS_PER_SHARD):
        metadata = {
            "district": shard_groups[rows][:1],
            "low": keys[rows][:1],
            "high": keys[rows][-1:],
        }
        yield metadata | {
            name: [values[rows].tobytes()] for name, values in payload.items()
        }


def _search_cell_range(
    index: VectorIndex, queries: DataFrame, k: int, first: int, end: float
) -> DataFrame:
    """Run one search round, returning each query's matches in the cells ranked from ``first`` to ``end`` (exclusive)."""
    sphere = index.sphere
    shards = index.shards
    sort_cols = [col("nearest")[0], "query_id"]
    sorted_df = queries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    query_batches = map_batches(
        sorted_df,
        partial(_route_queries, sphere, index.cells, first, end),
        _QUERY_BATCHES_SCHEMA,
    )
    query_batches = stage(
        query_batches.withColumn("parcel", monotonically_increasing_id())
    )
    shard_ranges = shards.select("district", "low", "high", "shard")
    batch_ranges = query_batches.select("parcel", "district", "near", "far")
    batch_shard_pairs = lookup_join(
        batch_ranges, shard_ranges, ["district"], col("parcel")
    )
    batch_shard_pairs = batch_shard_pairs.filter("near <= high AND far >= low").select(
        "parcel", "shard"
    )
    probes = batch_shard_pairs.join(query_batches, "parcel").repartition(
        get_parallelism(queries.sparkSession), "shard"
    )
    return map_batches(
        probes.drop("district").join(shards, "shard"),
        partial(_search_shards, sphere, k),
        _MATCHES_SCHEMA,
    )


def _route_queries(
    sphere: Sphere, cells: Cells, first: int, end: float, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield, per query block and shard group, the queries that must probe the group and their lower bounds for its cells."""
    for start in range(0, batch.num_rows, QUERIES_PER_BLOCK):
        block = batch[start : start + QUERIES_PER_BLOCK]
        ids = block["query_id"].to_numpy()
        thresholds = block["floor"].to_numpy()
        queries = to_matrix(block["vector"], sphere.n_dimensions)
        distances, radii = (
            sphere.query_distances(queries),
            sphere.radii(queries, thresholds)[:, None],
        )
        nearest = block["nearest"].flatten().to_numpy().reshape(len(ids), -1)
        ranks = np.full(distances.shape, ROUND_ENDS[-1])
        np.put_along_axis(ranks, nearest, np.arange(nearest.shape[1]), axis=1)
        bounds = np.where(
            (first <= ranks) & (ranks < end), cells.bounds(sphere, distances), np.inf
        )
        should_probe, cell_keys = bounds < radii, _CELL_WIDTH * np.arange(
            len(sphere.pivots)
        )
        min_keys, max_keys = (
            cell_keys + np.clip(distances + offset, 0, _CELL_WIDTH - 1)
            for offset in (-radii, radii)
        )
        for shard_group in np.unique(cells.districts[should_probe.any(axis=0)]):
            cell_slice = slice(
                *np.searchsorted(cells.districts, [shard_group, shard_group + 1])
            )
            probe_mask = should_probe[:, cell_slice]
            payload = {
                "query_ids": ids,
                "floors": thresholds,
                "bounds": bounds[:, cell_slice],
                "queries": queries,
            }
            yield {
                "district": [shard_group],
                "near": [min_keys[:, cell_slice][probe_mask].min()],
                "far": [max_keys[:, cell_slice][probe_mask].max()],
                "first_pivot": [cell_slice.start],
                **{
                    name: [values[probe_mask.any(axis=1)].tobytes()]
                    for name, values in payload.items()
                },
            }


def _search_shards(sphere: Sphere, k: int, visits: pa.RecordBatch) -> Iterator[dict]:
    return (_search_shard(sphere, k, probe) for probe in visits.to_pylist())


def _search_shard(sphere: Sphere, k: int, probe: dict) -> dict:
    """Search one shard for a batch of queries, returning each query's top ``k`` matches that meet its score threshold."""
    ids = np.frombuffer(probe["ids"], np.int64)
    query_ids = np.frombuffer(probe["query_ids"], np.int64)
    vectors = np.frombuffer(probe["vectors"], np.int64).reshape(len(ids), -1)
    queries = np.frombuffer(probe["queries"], np.int64).reshape(len(query_ids), -1)
    top_scores = np.repeat(np.frombuffer(probe["floors"])[:, None], k, axis=1)
    radii = sphere.radii(queries, top_scores[:, 0])
    matches = [np.empty((3, 0), np.int64)]
    for annulus, lower_bounds in _annulus_lower_bounds(sphere, probe, queries):
        active = np.flatnonzero(lower_bounds < radii)
        scores = _inner_products(queries[active], vectors[annulus])
        is_not_self = query_ids[active, None] != ids[annulus]
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], np.where(is_not_self, scores, -np.inf)]), -k
        )[:, -k:]
        thresholds = top_scores[active].min(axis=1)
        radii[active] = sphere.radii(queries[active], thresholds)
        query_idx, vector_idx = np.nonzero(
            is_not_self & (scores >= thresholds[:, None])
        )
        matches.append(
            np.stack(
                [
                    query_ids[active[query_idx]],
                    ids[annulus][vector_idx],
                    scores[query_idx, vector_idx],
                ]
            )
        )
    query_id, vec_id, score = np.hstack(matches)
    order = np.lexsort((vec_id, ~score, query_id))
    top_idx = order[expand_runs(np.diff(run_offsets(query_id[order])))[1] < k]
    return {
        "query_id": query_id[top_idx],
        "vec_id": vec_id[top_idx],
        "score": score[top_idx],
    }


def _annulus_lower_bounds(
    sphere: Sphere, probe: dict, queries: np.ndarray
) -> list[tuple[slice, np.ndarray]]:
    """Return a shard's annuli, nearest first, with a lower bound on each query's distance to their vectors."""
    pivots = np.frombuffer(probe["pivots"], np.int32)
    distances = np.frombuffer(probe["distances"])
    cell_bounds = np.frombuffer(probe["bounds"]).reshape(len(queries), -1)
    annuli = []
    for rows in _iter_run_slices(pivots, VECTORS_PER_ANNULUS):
        pivot = pivots[rows.start]
        query_distances = sphere.query_distances(queries, pivot)
        radial_bounds = np.maximum(
            distances[rows][0] - query_distances, query_distances - distances[rows][-1]
        )
        annuli.append(
            (
                rows,
                np.maximum(radial_bounds, cell_bounds[:, pivot - probe["first_pivot"]]),
            )
        )
    return sorted(annuli, key=lambda annulus: annulus[1].min())


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in floating point when that is exact, otherwise with arbitrary-precision integers."""
    if _safe_norms(queries).max(initial=0) * _safe_norms(vectors).max() < 2.0**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, limits.min, limits.max
    ).astype(np.int64)


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms of at least 1, so the zero vector acts as a unit vector orthogonal to all others."""
    return np.maximum(np.linalg.norm(vectors.astype(float), axis=1), 1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
