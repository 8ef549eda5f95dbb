import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloom.llm import queries, vector_codes
from tallyloom.llm.vector_codes import (
    MAX_ERROR,
    Codebooks,
    compress_vectors,
    decompress_vectors,
    encode_vectors,
    with_group_error,
)
from tests.compare import arrow_to_rows, collect_rows, table
from tests.llm.corpus import sort_rows, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows, n_subspaces, n_centroids, n_iterations=2):
    """Run reference product quantization and return each row's (id, code, error) and the codebook digest."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subspace_dim = math.ceil(max(len(vector) for _, vector in rows) / n_subspaces)
    padded = [
        vector + [0] * (n_subspaces * subspace_dim - len(vector)) for _, vector in rows
    ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    codebook_values, assignments = [], []
    for start in range(0, n_subspaces * subspace_dim, subspace_dim):
        subvectors = [vector[start : start + subspace_dim] for vector in padded]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            codebook = [
                [sum(xs) // len(cluster) for xs in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebook_values += [x for centroid in codebook for x in centroid]
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    encoded_rows = [
        (
            vec_id,
            bytes(i for _, i in nearest),
            min(sum(error for error, _ in nearest), MAX_ERROR),
        )
        for (vec_id, _), nearest in zip(rows, zip(*assignments))
    ]
    return (
        sort_rows(encoded_rows),
        sha256(",".join(map(str, codebook_values)).encode()).hexdigest(),
    )


def quantize_and_collect(df, n_subspaces, n_centroids, **options):
    codebooks, encoded_df = compress_vectors(df, n_subspaces, n_centroids, **options)
    return (
        sort_rows(collect_rows(encoded_df.select("vec_id", "code", "error"))),
        codebooks.sha256(),
    )


@pytest.mark.parametrize("spread, n_pivots", [(1, 6), (40, 1), (10**8, 6), (2**62, 3)])
def test_codes_match_brute_force(spark, spread, n_pivots):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (300, 12))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -50))
    assert quantize_and_collect(
        table(spark, VECTOR_SCHEMA, rows).repartition(3), 4, 20, n_pivots=n_pivots
    ) == brute_force(rows, 4, 20)


def test_compression_job_matches_brute_force(spark, sample_dir):
    rows = arrow_to_rows(
        pq.read_table(
            f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
        )
    )
    encoded_rows, digest = brute_force(
        [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector, _ in rows],
        16,
        64,
    )
    labels = {vec_id: label for vec_id, _, label in rows}
    error_by_label = {
        label: sum(
            error for vec_id, _, error in encoded_rows if labels[vec_id] == label
        )
        for label in set(labels.values())
    }
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in encoded_rows
    ]
    assert sorted(
        collect_rows(queries.vector_compression(spark, sample_dir))
    ) == sorted(expected)


def test_bounds_prune_most_exact_distance_computations(monkeypatch):
    subvectors = np.random.default_rng(0).normal(0, 32, (2000, 4)).astype(np.int64)
    centroids = subvectors[:64]
    batch_sizes = []
    squared_distances = vector_codes._squared_distances
    pivots = vector_codes.select_farthest_pivots(centroids, 6)
    pivot_distances = vector_codes.distances(subvectors, pivots)
    monkeypatch.setattr(
        vector_codes,
        "_squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or squared_distances(a, b),
    )
    nearest, _ = vector_codes.nearest_entries(
        subvectors, pivot_distances, centroids, pivots
    )
    assert (
        nearest == squared_distances(subvectors[:, None], centroids).argmin(axis=1)
    ).all()
    assert sum(batch_sizes) < 0.06 * len(subvectors) * len(centroids)


def test_handles_edge_case_rows(spark, as_if_huge):
    valid_rows = [
        (1, [1, 2, 3, 4, 5]),
        (2, []),
        (3, [-7]),
        (3, [-7]),
        (3, [-9, 1]),
        (None, [0, 0, 9]),
        (4, [2] * 5),
    ]
    df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*valid_rows, (0, None), (-1, [1, None])])
    )
    df = df.selectExpr(
        "*",
        "'extra' AS pivot_distances",
        "'extra' AS code",
        "nullif(vec_id % 2, 0) AS parity",
    )
    assert quantize_and_collect(df, 2, 3) == brute_force(valid_rows, 2, 3)

    codebooks, encoded_df = compress_vectors(df, 2, 3)
    rows = decompress_vectors(
        with_group_error(encoded_df, "parity", "total"), codebooks
    ).collect()
    assert len(rows) == len(valid_rows)
    for row in rows:
        assert (
            sum((x - y) ** 2 for x, y in zip(row.vector + [0] * 6, row.decoded))
            == row.error
        )
        assert row.total == sum(
            other.error for other in rows if other.parity == row.parity
        )
        assert row.pivot_distances == row.group == "extra"


def test_handles_fewer_rows_than_centroids(spark):
    rows = [(2, [5, 5]), (1, [0, 1])]
    assert quantize_and_collect(
        table(spark, VECTOR_SCHEMA, rows), 2, 64
    ) == brute_force(rows, 2, 64)


def test_handles_empty_input(spark):
    assert quantize_and_collect(table(spark, VECTOR_SCHEMA, []), 16, 64) == (
        [],
        sha256().hexdigest(),
    )


def round_trip_codebooks(spark, codebooks, output_dir):
    codebooks.to_table(spark).repartition(3).write.parquet(
        str(output_dir / "codebooks")
    )
    return Codebooks.from_table(spark.read.parquet(str(output_dir / "codebooks")))


@pytest.mark.parametrize(
    "fitted_spread, new_spread", [(2, 2), (40, 2**62), (2**62, 40), (40, 10**9)]
)
def test_encoding_with_restored_codebooks_matches_brute_force(
    spark, tmp_path, fitted_spread, new_spread
):
    rng = np.random.default_rng(1)
    train_vectors, new_vectors = (
        rng.integers(-spread, spread + 1, (60, 6)).tolist()
        for spread in (fitted_spread, new_spread)
    )
    codebooks, encoded_df = compress_vectors(
        table(spark, VECTOR_SCHEMA, enumerate(train_vectors)), 3, 10
    )
    restored_codebooks = round_trip_codebooks(spark, codebooks, tmp_path)
    assert restored_codebooks.sha256() == codebooks.sha256()

    def encode_brute_force(vector):
        nearest = [
            min(
                (
                    (vector[2 * subspace] - x) ** 2
                    + (vector[2 * subspace + 1] - y) ** 2,
                    i,
                )
                for i, (x, y) in enumerate(codebook)
            )
            for subspace, codebook in enumerate(codebooks.entries.tolist())
        ]
        return bytes(i for _, i in nearest), min(
            sum(error for error, _ in nearest), MAX_ERROR
        )

    rows = list(enumerate(train_vectors + new_vectors))
    actual = sorted(
        collect_rows(
            encode_vectors(table(spark, VECTOR_SCHEMA, rows), restored_codebooks)
        )
    )
    assert actual == [
        (vec_id, vector, *encode_brute_force(vector)) for vec_id, vector in rows
    ]
    assert actual[: len(train_vectors)] == sorted(collect_rows(encoded_df))


def test_encoding_handles_nulls_dimension_mismatches_and_empty_codebooks(
    spark, tmp_path
):
    train_df = table(spark, VECTOR_SCHEMA, [(0, [0, 0]), (1, [4, 4])])
    rows = [
        (1, None),
        (2, [1, None]),
        (3, []),
        (4, [5]),
        (4, [5]),
        (5, [2, 3]),
        (6, [1, 2, 3]),
    ]
    new_df = add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    codebooks = compress_vectors(train_df, 2).codebooks
    assert sorted(
        collect_rows(
            encode_vectors(new_df, codebooks).select("vec_id", "code", "error")
        )
    ) == [
        (3, bytes([0, 0]), 0),
        (4, bytes([1, 0]), 1),
        (4, bytes([1, 0]), 1),
        (5, bytes([0, 1]), 5),
        (6, None, None),
    ]
    assert encode_vectors(new_df.limit(0), codebooks).isEmpty()
    empty_codebooks = round_trip_codebooks(
        spark, compress_vectors(train_df.limit(0), 2).codebooks, tmp_path
    )
    assert (
        collect_rows(encode_vectors(new_df, empty_codebooks).select("code", "error"))
        == [(None, None)] * 5
    )


def test_encodes_streaming_dataframe(spark, tmp_path):
    vectors_df = table(spark, VECTOR_SCHEMA, [(i, [i, -i]) for i in range(9)])
    codebooks, encoded_df = compress_vectors(vectors_df, 2, 3)
    vectors_df.write.parquet(str(tmp_path / "feed"))
    stream_df = encode_vectors(
        spark.readStream.schema(VECTOR_SCHEMA).parquet(str(tmp_path / "feed")),
        codebooks,
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    assert writer.start(str(tmp_path / "out")).awaitTermination(60)
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "out")))) == sorted(
        collect_rows(encoded_df)
    )
