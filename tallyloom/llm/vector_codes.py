"""Compress integer vectors to one byte per subvector, using product quantization with LAESA search.

Each vector is split into subvectors (*parts*), and each subvector is replaced by the nearest entry in
the codebook for its position. Codebooks are trained by k-means iterations over all rows.

A subvector's distances to a few fixed pivots are computed once and stored with its row, so each
iteration only recomputes the entries' pivot distances. By the triangle inequality, the difference of
the two is a lower bound on the distance between subvector and entry. Entries are searched in order of
lower bound until the next bound exceeds the best exact distance (Micó, Oncina and Vidal, 1994).

Rows are never shuffled. Each task emits only partial sums per entry, and the driver holds only the codebooks.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    least,
    lit,
    size,
    struct,
    when,
)

from tallyloom.llm.arrays import to_binary_array, flatten_bytes, to_list_array
from tallyloom.llm.frames import map_partitions, unique_column_name, with_arrow_columns
from tallyloom.llm.vectors import to_matrix
from tallyloom.operators.joins import lookup_join
from tallyloom.staging import stage

MAX_ERROR = (1 << 63) - 1
N_PIVOTS = 6

# Pivot distances are stored as float32, so bounds are relaxed by well over its relative rounding error.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks.

    ``entries`` and ``pivots`` each hold one integer matrix per subvector position, with a row per entry or pivot.
    """

    entries: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, n_pivots: int) -> "Codebooks":
        return cls(
            entries,
            np.stack(
                [select_farthest_pivots(codebook, n_pivots) for codebook in entries]
            ),
        )

    @classmethod
    def from_table(cls, table: DataFrame, n_pivots: int = N_PIVOTS) -> "Codebooks":
        """Load codebooks from the output of `to_table`. Pivots are reselected, which does not affect the codes."""
        arrow_table = table.orderBy("part", "index").select("part", "entry").toArrow()
        n_parts = len(arrow_table["part"].unique()) or 1
        entries = arrow_table["entry"].combine_chunks()
        width = len(entries[0]) if len(entries) else 1
        components = entries.flatten().to_numpy()
        dtype = _choose_integer_dtype(
            [components.min(initial=0), components.max(initial=0)], n_parts * width
        )
        return cls.of(components.astype(dtype).reshape(n_parts, -1, width), n_pivots)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``entry`` for each ``part`` and ``index``. Store this with the codes; decoding requires it."""
        n_parts, n_entries, width = self.entries.shape
        part, index = np.indices((n_parts, n_entries), np.int32).reshape(2, -1)
        entry = to_list_array(
            width * np.arange(len(part) + 1), self.entries.ravel().astype(np.int64)
        )
        return spark.createDataFrame(
            pa.table({"part": part, "index": index, "entry": entry})
        )

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into subvectors, returning one matrix per position with a row per vector."""
        n_parts, _, width = self.entries.shape
        return _split_subvectors(vectors, n_parts, width, self.entries.dtype)

    def sha256(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, ordered by part, entry and position."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


class CompressedVectors(NamedTuple):
    codebooks: Codebooks
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    n_pivots: int = N_PIVOTS,
) -> CompressedVectors:
    """Train codebooks on rows of ``vec_id`` and ``vector`` (an integer array), and add ``code`` and squared ``error``.

    Codebooks are initialized from the subvectors of the ``n_entries`` smallest ids, or of all rows if
    there are fewer. Each k-means round updates an entry to the mean of its assigned subvectors, rounded
    down; an entry with none assigned is unchanged. Ties go to the lower index. ``n_pivots`` affects
    only performance, never the result.

    Rows with a null vector or component are dropped. The remaining vectors, including empty ones, are
    zero-padded to the longest length, rounded up to a multiple of ``n_parts``. Duplicate rows all count.
    Null ids sort last, and equal ids are ordered by vector. Arithmetic is exact, except that ``error``
    is capped at `MAX_ERROR`.
    """
    if not (1 <= n_entries <= 256 and n_parts >= 1 and n_pivots >= 1):
        raise ValueError(
            "A code needs at least one part and one pivot, and 1 to 256 entries."
        )
    rows = _drop_incomplete_vectors(vectors)
    codebooks = _init_codebooks(rows, n_parts, n_entries, n_pivots)
    distances_col = unique_column_name(rows, "pivot_distances")
    rows = stage(
        with_arrow_columns(
            rows,
            partial(_compute_pivot_distances, codebooks, distances_col),
            f"{distances_col} binary",
            "vector",
        )
    )
    for _ in range(n_rounds):
        codebooks = _refine_codebooks(codebooks, rows.select("vector", distances_col))
    encoded = with_arrow_columns(
        rows,
        partial(_encode, codebooks),
        "code binary, error bigint",
        "vector",
        distances_col,
    )
    return CompressedVectors(codebooks, encoded.drop(distances_col))


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` and ``error`` to new rows using existing codebooks. Runs in one pass, so it suits streaming.

    Rows are dropped and padded as in `compress_vectors`. Both columns are null for a vector with more
    dimensions than the codebooks cover, and for all vectors if the codebooks are empty.
    """
    rows, (n_parts, n_entries, width) = (
        _drop_incomplete_vectors(vectors),
        codebooks.entries.shape,
    )
    if not n_entries:
        return rows.withColumns(
            {"code": lit(None).cast("binary"), "error": lit(None).cast("bigint")}
        )
    encoded = with_arrow_columns(
        rows,
        partial(_encode_new_vectors, codebooks),
        "code binary, error bigint",
        "vector",
    )
    is_encodable = size("vector") <= n_parts * width
    return encoded.withColumns(
        {name: when(is_encodable, col(name)) for name in ("code", "error")}
    )


def decompress_vectors(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``decoded`` vector reconstructed from each ``code``. A null code decodes to an empty vector."""
    n_parts, _, width = codebooks.entries.shape

    def decode(codes: pa.Array) -> dict:
        indexes, offsets = flatten_bytes(codes)
        entries = codebooks.entries[np.arange(len(indexes)) % n_parts, indexes]
        return {
            "decoded": to_list_array(offsets * width, entries.ravel().astype(np.int64))
        }

    return with_arrow_columns(rows, decode, "decoded array<bigint>", "code")


def with_group_error(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add column ``name`` with the total ``error`` per ``group``, capped at `MAX_ERROR`. Null keys form one group."""
    key_col = unique_column_name(rows, "group")
    keyed = stage(rows).drop(name).withColumn(key_col, struct(group))
    total = least(F.sum(col("error").cast("decimal(28,0)")), lit(MAX_ERROR)).cast(
        "bigint"
    )
    return lookup_join(
        keyed, keyed.groupBy(key_col).agg(total.alias(name)), [key_col], col("vec_id")
    ).drop(key_col)


def nearest_entries(
    parts: np.ndarray,
    pivot_distances: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest entry index and squared distance. The search is vectorized across subvectors."""
    entry_distances = distances(entries, pivots)
    lower_bounds = np.zeros((len(parts), len(entries)), np.float32)
    for parts_to_pivot, entries_to_pivot in zip(
        pivot_distances.T, entry_distances.T.copy()
    ):
        np.maximum(
            lower_bounds,
            np.abs(parts_to_pivot[:, None] - entries_to_pivot),
            out=lower_bounds,
        )
    tolerance = _FLOAT_TOLERANCE * (pivot_distances.max(axis=1) + entry_distances.max())

    active = np.arange(len(parts))
    candidates = lower_bounds.argmin(axis=1)
    nearest = candidates.copy()
    errors = _squared_distances(parts, entries[candidates])
    while len(active):
        lower_bounds[active, candidates] = np.inf
        candidates = lower_bounds[active].argmin(axis=1)
        can_improve = (
            lower_bounds[active, candidates]
            <= np.sqrt(errors[active].astype(float)) + tolerance[active]
        )
        active = active[can_improve]
        candidates = candidates[can_improve]
        candidate_errors = _squared_distances(parts[active], entries[candidates])
        is_better = (candidate_errors < errors[active]) | (
            (candidate_errors == errors[active]) & (candidates < nearest[active])
        )
        nearest[active[is_better]], errors[active[is_better]] = (
            candidates[is_better],
            candidate_errors[is_better],
        )
    return nearest, errors


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with a row per point and a column per pivot."""
    return np.sqrt(_squared_distances(points[:, None], pivots).astype(float)).astype(
        np.float32
    )


def select_farthest_pivots(entries: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the entry farthest from the origin."""
    pivot_indexes = []
    min_distances = _squared_distances(entries, 0)
    for i in range(min(n_pivots, len(entries))):
        pivot_indexes.append(min_distances.argmax())
        new_distances = _squared_distances(entries, entries[pivot_indexes[-1]])
        min_distances = np.minimum(min_distances, new_distances) if i else new_distances
    return entries[pivot_indexes]


def _squared_distances(one: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    differences = one - other
    return np.einsum("...i,...i->...", differences, differences)


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.withColumn("vector", col("vector").cast("array<bigint>"))
    return rows.filter("forall(vector, x -> x IS NOT NULL)")


def _choose_integer_dtype(extremes: Iterable[int], n_dimensions: int) -> np.dtype:
    """Return int64, or object (Python integers) if a squared distance could overflow int64."""
    max_abs = max(abs(int(value)) for value in extremes)
    return np.dtype(
        object if (2 * max_abs) ** 2 * n_dimensions > MAX_ERROR else np.int64
    )


def _split_subvectors(
    vectors: pa.ListArray, n_parts: int, width: int, dtype: np.dtype
) -> np.ndarray:
    matrix = to_matrix(vectors, n_parts * width).reshape(len(vectors), n_parts, width)
    return matrix.swapaxes(0, 1).astype(dtype, order="C")


def _init_codebooks(
    rows: DataFrame, n_parts: int, n_entries: int, n_pivots: int
) -> Codebooks:
    agg_exprs = (
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    max_length, min_value, max_value = (
        value or 0 for value in rows.agg(*agg_exprs).first()
    )
    width = max(math.ceil(max_length / n_parts), 1)
    dtype = _choose_integer_dtype([min_value, max_value], n_parts * width)
    seeds = (
        rows.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .select("vector")
        .toArrow()
    )
    return Codebooks.of(
        _split_subvectors(seeds["vector"].combine_chunks(), n_parts, width, dtype),
        n_pivots,
    )


def _compute_pivot_distances(
    books: Codebooks, name: str, vectors: pa.ListArray
) -> dict:
    return {
        name: _pack_rows(
            np.hstack(list(map(distances, books.parts_of(vectors), books.pivots)))
        )
    }


def _assign_nearest_entries(
    books: Codebooks, parts: np.ndarray, measured: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest entry indexes and their squared distances, each of shape ``(n_parts, n_vectors)``."""
    pivot_distances = (
        flatten_bytes(measured)[0]
        .view(np.float32)
        .reshape(len(measured), len(parts), -1)
        .swapaxes(0, 1)
    )
    nearest, errors = zip(
        *map(nearest_entries, parts, pivot_distances, books.entries, books.pivots)
    )
    return np.stack(nearest), np.stack(errors)


def _refine_codebooks(books: Codebooks, rows: DataFrame) -> Codebooks:
    """Run one k-means iteration. A ``cell`` is a component's index in the flattened entries array."""
    partial_sums = map_partitions(
        rows,
        partial(_compute_cell_sums, books),
        "cell int, n bigint, total decimal(38,0)",
    )
    entries = books.entries.copy()
    for cell, n, total in (
        partial_sums.groupBy("cell").agg(F.sum("n"), F.sum("total")).collect()
    ):
        entries.flat[cell] = int(total) // n
    return replace(books, entries=entries)


def _compute_cell_sums(
    books: Codebooks, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    totals = np.zeros_like(books.entries)
    counts = np.zeros(books.entries.shape[:2], np.int64)
    for vectors, packed_distances in (batch.columns for batch in batches):
        parts = books.parts_of(vectors)
        assignments = (
            np.arange(len(parts))[:, None],
            _assign_nearest_entries(books, parts, packed_distances)[0],
        )
        np.add.at(totals, assignments, parts)
        np.add.at(counts, assignments, 1)
    counts = np.repeat(counts, totals.shape[2])
    cells = np.flatnonzero(counts)
    yield {
        "cell": cells,
        "n": counts[cells],
        "total": pa.array(totals.ravel()[cells].tolist(), pa.decimal128(38, 0)),
    }


def _encode(books: Codebooks, vectors: pa.ListArray, measured: pa.Array) -> dict:
    nearest, errors = _assign_nearest_entries(books, books.parts_of(vectors), measured)
    error = np.minimum(errors.sum(axis=0), MAX_ERROR).astype(np.int64)
    return {"code": _pack_rows(nearest.T.astype(np.uint8)), "error": error}


def _encode_new_vectors(books: Codebooks, vectors: pa.ListArray) -> dict:
    """Encode a batch, choosing its dtype separately because new vectors may exceed the range of the training data."""
    arrays, (n_parts, _, width) = (
        vectors.flatten().to_numpy(),
        books.entries,
        books.pivots,
    ), books.entries.shape
    extremes = [
        reduce_fn(array, initial=0)
        for array in arrays
        for reduce_fn in (np.min, np.max)
    ]
    dtype = _choose_integer_dtype(extremes, n_parts * width)
    books = Codebooks(books.entries.astype(dtype), books.pivots.astype(dtype))
    return _encode(
        books, vectors, **_compute_pivot_distances(books, "measured", vectors)
    )


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())
