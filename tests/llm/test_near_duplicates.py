import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import linking, near_duplicates
from tallyloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    sign,
)
from tests.compare import collect_rows, table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
    generate_words,
)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def brute_force(rows, width=5):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components(dict(shingle_sets), edges)
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates(seed, n_copies):
    """Generate edited copies of one text, with similarities both above and below the threshold."""
    rng = random.Random(seed)
    base_words = generate_words(seed, 90)
    edits = (rng.sample(range(90), rng.randrange(4)) for _ in range(n_copies))
    return [
        " ".join(
            f"new{rng.randrange(3)}" if i in positions else base_words[i]
            for i in range(90)
        )
        for positions in edits
    ]


def generate_corpus():
    chain_words = generate_words("chain", 400)
    texts = [
        *generate_near_duplicates(1, 120),
        *generate_near_duplicates(2, 12),
        *generate_near_duplicates(3, 3),
        *(generate_text(seed, 30) for seed in range(10, 30)),
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def generate_template_pages(spark, n_pages):
    """Generate pages of 100 shingles each, with a pairwise Jaccard similarity of 0.695."""
    unique_words_expr = (
        "array_join(transform(sequence(1, 18), no -> id || '-' || no), ' ')"
    )
    template = " ".join(f"word{i}" for i in range(85))
    return spark.range(n_pages).selectExpr(
        "id AS doc_id", f"'{template} ' || {unique_words_expr} AS text"
    )


@pytest.mark.parametrize("width", [4, 5])
def test_components_match_brute_force(spark, width):
    grouped_df = group_near_duplicates(
        documents(spark, generate_corpus()), SimilarityConfig(shingle_words=width)
    )
    assert sort_rows(collect_rows(grouped_df)) == brute_force(generate_corpus(), width)


def test_scattered_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(linking, "MAX_OPEN_BLOCKS", 1)
    rng, texts = random.Random(2), []
    for i in range(240):
        snippets = [
            generate_text(f"snippet {snippet_id}", 8)
            for snippet_id in sorted(rng.sample(range(9), rng.randrange(4)))
        ]
        texts.append(
            " ".join(
                [
                    generate_text(i % 2, 70),
                    *snippets,
                    generate_text(f"own {i}", rng.randrange(2 + 8 * (i % 2), 25)),
                ]
            )
        )
    rows = [*enumerate(texts, 1000), *generate_corpus()]
    expected = brute_force(rows, 4)
    assert (
        sort_rows(
            collect_rows(
                group_near_duplicates(documents(spark, rows), SimilarityConfig(4))
            )
        )
        == expected
    )
    assert 60 < sum(is_kept for doc_id, *_, is_kept in expected if doc_id >= 1000) < 220


def test_shuffle_size_scales_linearly_for_templated_pages(spark, task_metrics):
    def measure_shuffle_bytes(n_pages):
        def run():
            assert (
                group_near_duplicates(
                    generate_template_pages(spark, n_pages), SimilarityConfig(4)
                )
                .filter("NOT kept")
                .isEmpty()
            )

        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics(run)
        )

    assert measure_shuffle_bytes(32_000) < 10 * measure_shuffle_bytes(4_000)


def test_groups_larger_than_block_size_match_brute_force(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "SETS_PER_BLOCK", 4)
    assert sort_rows(
        collect_rows(group_near_duplicates(documents(spark, generate_corpus())))
    ) == brute_force(generate_corpus())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (6, "two\nWORDS"),
        (6, "two\nWORDS"),
        (7, "É"),
        (8, "é"),
        (None, "two words"),
        (9, long_text),
        (10, long_text + " more"),
        (11, "again"),
        (11, "again"),
    ]
    df = add_conflicting_columns(documents(spark, rows))
    assert sort_rows(collect_rows(group_near_duplicates(df))) == brute_force(rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sort_rows(row[0] for row in collect_rows(deduplicated_df)) == sort_rows(
        [1, 2, 3, 4, 5, 7, 8, None, 9, 11]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 40)
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((1000, leaf) for leaf in nodes[150:]),
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = linking.connected_components(
        table(spark, "one bigint, other bigint", edges)
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_odd_sketches_estimate_high_similarity_and_lsh_bands_collide():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(start, start + 90))
        for pair_id in range(300)
        for start in (0, 10)
    ]
    signatures = sign(config, pa.array(texts))
    sketches = [int.from_bytes(sketch) for sketch in signatures["sketch"]]
    bands = signatures["bands"].to_pylist()
    estimates = config.estimate(
        np.array([(a ^ b).bit_count() for a, b in zip(sketches[::2], sketches[1::2])])
    )
    assert abs(estimates.mean() - 0.8) < 0.01 and estimates.std() < 0.035
    assert estimates.min() >= config.lowest_estimate() > 0.6
    assert all(set(a) & set(b) for a, b in zip(bands[::2], bands[1::2]))
