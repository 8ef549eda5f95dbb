import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.llm import search
from tallyloom.llm.search import build_index, search_top_k
from tallyloom.llm.vectors import quantize
from tests.compare import collect_rows, table
from tests.llm.corpus import add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(search, "VECTORS_PER_SHARD", 32)
    monkeypatch.setattr(search, "VECTORS_PER_ANNULUS", 5)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 4)


@pytest.mark.parametrize("n_dimensions, spread", [(2, 1000), (3, 2), (24, 50)])
def test_top_k_matches_brute_force(spark, small_shards, n_dimensions, spread):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (600, n_dimensions))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), -100))
    result_df = search_top_k(
        build_index(table(spark, VECTOR_SCHEMA, vectors)),
        table(spark, VECTOR_SCHEMA, vectors[::10]),
        k=5,
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force(vectors, vectors[::10], 5)
    )


@pytest.mark.parametrize("cluster_spread, max_share", [(32, 0.05), (0, 1.0)])
def test_bounds_prune_distant_vectors_and_no_pair_is_scored_twice(
    spark, monkeypatch, cluster_spread, max_share
):
    rng = np.random.default_rng(1)
    n_scored = spark.sparkContext.accumulator(0)
    inner_products = search._inner_products
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda a, b: n_scored.add(len(a) * len(b)) or inner_products(a, b),
    )
    centroids = rng.normal(0, cluster_spread, (64, 64))
    points = (
        centroids[rng.integers(64, size=40_000)] + rng.normal(0, 4, (40_000, 64))
    ).astype(np.int64)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    result_df = search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 200 = 0"), k=5
    )

    scores = points[::200] @ points.T
    scores[np.arange(200), np.arange(0, 40_000, 200)] = scores.min() - 1
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [
        vec_id for _, _, vec_id, _ in sorted(collect_rows(result_df))
    ] == expected.ravel().tolist()
    assert 0 < n_scored.value <= max_share * scores.size


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (5, [2**40 + 1, 1]),
        (6, [2**40, -7]),
        (7, [-3, 9]),
    ]
    rows = [
        *valid_rows,
        valid_rows[3],
        (7, [-4, 0]),
        (8, None),
        (9, [1, None]),
        (None, [9, 9]),
    ]
    df = add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    assert sorted(collect_rows(search_top_k(build_index(df), df, k=9))) == list(
        brute_force(valid_rows, valid_rows, 9)
    )


def test_handles_empty_index_or_queries(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    assert search_top_k(build_index(empty_df), single_row_df, k=5).isEmpty()
    assert search_top_k(build_index(single_row_df), empty_df, k=5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None], None, []]
    df = table(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    assert collect_rows(df.select(quantize(col("embedding")))) == [
        ([128, -1],),
        *[(None,)] * 4,
        ([],),
    ]
