import math

import numpy as np
import pytest

from tallyloom.llm import similar_vectors
from tallyloom.llm.sign_tables import Closeness, SignTables
from tallyloom.llm.similar_vectors import drop_similar_vectors, group_similar_vectors
from tests.compare import collect_rows, table
from tests.llm.corpus import sort_rows, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
HIGH_RECALL_CONFIG = Closeness(miss_chance=1e-8)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Rotate unit vectors in random directions so each has the given cosine similarity to its original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(points):
    adjacency, roots = unit(points) @ unit(points).T >= 0.9, np.arange(len(points))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(points)).min(axis=1), roots
    ):
        roots = new_roots
    return [
        (vec_id, n - 1, root, root == vec_id)
        for vec_id, (n, root) in enumerate(zip(adjacency.sum(axis=1), roots))
    ]


def grouped(spark, points, config=Closeness()):
    df = table(spark, EMBEDDING_SCHEMA, enumerate(points.tolist())).repartition(3)
    return sorted(collect_rows(group_similar_vectors(df, config)))


def generate_clusters():
    """Generate singletons, duplicates, a chain, and two clusters with similarities above and below the threshold."""
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.standard_normal((150, 24)))
    clusters = rotate_vectors(
        rng,
        np.repeat(base_vectors[:2], [90, 30], axis=0),
        rng.uniform(0.88, 1, (120, 1)) ** 0.7,
    )
    chain = [base_vectors[2:3]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.92))
    points = np.vstack(
        [
            base_vectors,
            clusters,
            *chain,
            np.repeat(clusters[:3], [20, 2, 1], axis=0),
            7 * base_vectors[5:8],
        ]
    )
    return rng.permutation(points)


def test_edge_counts_and_components_match_brute_force(spark):
    assert grouped(spark, generate_clusters(), HIGH_RECALL_CONFIG) == brute_force(
        generate_clusters()
    )


def test_oversized_buckets_count_each_edge_exactly_once(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(similar_vectors, "NODES_PER_BLOCK", 8)
    assert grouped(spark, generate_clusters(), HIGH_RECALL_CONFIG) == brute_force(
        generate_clusters()
    )


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.standard_normal((3000, 64)))
    rotated = rotate_vectors(
        rng, originals, np.repeat([[0.9001], [0.8999]], 1500, axis=0)
    )
    degrees = np.array(
        [row[1] for row in grouped(spark, np.vstack([originals, rotated]))]
    )
    assert (
        degrees[:1500].mean() >= 0.995
        and degrees.max() == 1
        and not degrees[1500:3000].any()
    )


@pytest.mark.parametrize("n_vectors", [1000, 10**6, 10**9])
def test_lsh_tables_maintain_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(2)
    lsh_tables = SignTables.sized_for(Closeness(), n_vectors, 64)
    originals = unit(rng.standard_normal((4000, 64)))
    flipped_bits = lsh_tables.signs(originals) ^ lsh_tables.signs(
        rotate_vectors(rng, originals, 0.9)
    )
    assert (~(flipped_bits[:, None] & lsh_tables.masks).any(axis=2)).any(
        axis=1
    ).mean() >= 0.995


def test_groups_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n_compared = spark.sparkContext.accumulator(0)
    cosines = similar_vectors._cosines
    monkeypatch.setattr(
        similar_vectors,
        "_cosines",
        lambda a, b: n_compared.add(len(a) * len(b)) or cosines(a, b),
    )
    points = unit(rng.standard_normal((9000, 64)))
    points[::3] = rotate_vectors(rng, np.repeat(points[:1], 3000, axis=0), 0.99)
    actual = grouped(spark, points)
    assert actual == [
        (vec_id, 0, vec_id, True) if vec_id % 3 else (vec_id, 2999, 0, vec_id == 0)
        for vec_id in range(9000)
    ]
    assert 0 < n_compared.value < 10 * len(points)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_embeddings, 100),
        (None, [1.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (3, [-1.0]),
    ]
    rows += [(4, [0.0, 3.0, 1.0, 0.0]), (5, [0.0, 3.0, 0.0, 1.0])]
    df = add_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    expected = [(vec_id, 0, vec_id, True) for vec_id in (None, 3, *range(100, 108))]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert sort_rows(collect_rows(group_similar_vectors(df))) == sort_rows(expected)
    deduplicated_df = drop_similar_vectors(df)
    assert (
        deduplicated_df.columns == df.columns
        and deduplicated_df.count() == len(rows) - 3
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()
