"""Group near-duplicate embeddings, such as those of paraphrases, by cosine similarity.

Identical vectors are deduplicated into one node. Nodes are bucketed in several LSH tables (see
`sign_tables`), and only their signatures are shuffled. Vectors are joined back for nodes that have a
candidate pair, which is then verified by exact cosine similarity. Each task returns per-node link
counts and a spanning forest instead of the pairs, and distributed connected components merges the forests.

An oversized bucket is split into blocks, and each pair of blocks is processed as a separate tile. A
large cluster of near-duplicates would produce many tiles, so it is assigned a *hub* (a centroid). By the
triangle inequality, vectors within half the threshold angle of a hub form a clique, so they only need
to be compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.arrays import to_list_array, run_offsets
from tallyloom.llm.frames import map_groups, settled, with_arrow_columns
from tallyloom.llm.linking import connected_components, union_find
from tallyloom.llm.sign_tables import SIGNATURE_WORDS, Closeness, SignTables
from tallyloom.llm.vectors import is_finite, to_matrix
from tallyloom.operators.joins import lookup_join
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

NODES_PER_BLOCK = 256

_NO_HUB = -1
_FLOAT_TOLERANCE = 1e-9


@settled
def group_similar_vectors(
    embeddings: DataFrame, closeness: Closeness = Closeness(), sample_size: int = 4096
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of similar vectors.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``
    for each input row.

    Pairs below the similarity threshold are never linked. Cosine similarity is computed in double
    precision, with shorter vectors zero-padded. Sampling is only used to choose hubs, from at most
    ``sample_size`` vectors.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked. A
    row with a null id is excluded from matching, has no component and is kept. Every row counts as a
    vector, so duplicate rows link to each other, and rows with the same id share a component.
    """
    rows = _with_digests(embeddings)
    nodes = stage(_deduplicate_vectors(rows))
    n_nodes, n_dimensions = nodes.agg(count("*"), F.max(size("vector"))).first()
    tables = SignTables.sized_for(closeness, n_nodes, n_dimensions or 1)

    signatures = with_arrow_columns(
        nodes, partial(_compute_signatures, tables), "signs array<bigint>", "vector"
    )
    signatures = stage(signatures.select("node", "signs", lit(_NO_HUB).alias("hub")))
    hot_buckets = stage(
        _assign_buckets(signatures, tables)
        .groupBy("bucket")
        .count()
        .filter(f"count > {NODES_PER_BLOCK}")
    )
    links = nodes.filter("n_copies > 1").selectExpr(
        "node", "n_copies - 1 AS n_links", "first_id", "first_id AS root"
    )
    if not hot_buckets.isEmpty():
        hot_bucket_nodes = (
            _assign_buckets(signatures, tables, hot_buckets).select("node").distinct()
        )
        hub_members = _assign_hubs(
            stage(nodes.join(hot_bucket_nodes, "node", "left_semi")),
            tables,
            closeness,
            sample_size,
        )
        signatures = stage(
            signatures.drop("hub")
            .join(hub_members.select("node", "hub"), "node", "left")
            .fillna(_NO_HUB, ["hub"])
        )
        links = links.unionByName(_link_within_hubs(hub_members))
    verified_links = _find_verified_links(
        _assign_tiles(signatures, tables, hot_buckets), nodes, tables, closeness
    )
    return _assign_groups(rows, nodes, stage(links.unionByName(verified_links)))


def drop_similar_vectors(
    embeddings: DataFrame, closeness: Closeness = Closeness()
) -> DataFrame:
    """Drop near-duplicates, returning the input rows whose id `group_similar_vectors` marks as ``kept``."""
    duplicate_ids = (
        group_similar_vectors(embeddings, closeness).filter("NOT kept").select("vec_id")
    )
    return embeddings.join(
        duplicate_ids, embeddings["vec_id"] == duplicate_ids["vec_id"], "left_anti"
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and a 128-bit ``digest`` of the vector, which is null for invalid rows."""
    vec_id = col("vec_id").cast("bigint")
    vector = col("embedding")
    is_valid = vec_id.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    digest = struct(
        xxhash64(lit(0), vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    return embeddings.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per digest. Node ids can change on task retry, so stage the result before using it."""
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first("vector").alias("vector"),
        )
    )
    return distinct_vectors.withColumn("node", monotonically_increasing_id())


def _assign_buckets(
    signatures: DataFrame, tables: SignTables, bucket_filter: DataFrame | None = None
) -> DataFrame:
    """Explode each node into a row per LSH ``table`` with its ``bucket``, limited to ``bucket_filter`` if given."""
    members = signatures.select(
        "*", posexplode(tables.buckets(col("signs"))).alias("table", "bucket")
    )
    return (
        members
        if bucket_filter is None
        else lookup_join(members, bucket_filter, ["bucket"], col("node"))
    )


def _assign_hubs(
    nodes: DataFrame, tables: SignTables, closeness: Closeness, sample_size: int
) -> DataFrame:
    """Return the nodes within half the threshold angle of a hub, each with its first matching ``hub``."""
    min_hub_cosine = math.sqrt((1 + closeness.min_cosine) / 2) + _FLOAT_TOLERANCE
    sample = (
        nodes.orderBy("digest")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    hubs = _find_hubs(
        _rescale_vectors(sample, tables), closeness.min_cosine, min_hub_cosine
    )

    def find_first_hub(vectors: pa.ListArray) -> dict:
        is_near = _cosines(_rescale_vectors(vectors, tables), hubs) >= min_hub_cosine
        return {
            "hub": np.where(
                is_near.any(axis=1),
                np.pad(is_near, [(0, 0), (0, 1)]).argmax(axis=1),
                _NO_HUB,
            )
        }

    assigned = with_arrow_columns(nodes, find_first_hub, "hub int", "vector")
    return stage(
        assigned.filter(col("hub") != _NO_HUB).select(
            "node", "hub", "first_id", "n_copies"
        )
    )


def _find_hubs(
    sample: np.ndarray, min_cosine: float, min_hub_cosine: float, min_members: int = 8
) -> np.ndarray:
    """Greedily cluster the sample and return the centroids. Each unassigned vector is tried as a seed."""
    remaining = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    hubs = [sample[:0]]
    while len(remaining) >= min_members:
        hub = remaining[remaining @ remaining[0] >= min_cosine - _FLOAT_TOLERANCE].mean(
            axis=0
        )
        is_member = remaining @ hub >= min_hub_cosine * np.linalg.norm(hub)
        if is_member.sum() >= min_members:
            hubs.append(hub[None])
            remaining = remaining[~is_member]
        else:
            remaining = remaining[1:]
    return np.vstack(hubs)


def _link_within_hubs(hub_members: DataFrame) -> DataFrame:
    cliques = hub_members.groupBy("hub").agg(
        F.sum("n_copies").alias("size"), F.min("first_id").alias("root")
    )
    joined = lookup_join(hub_members, cliques, ["hub"], col("node"))
    return joined.selectExpr("node", "size - n_copies AS n_links", "first_id", "root")


def _assign_tiles(
    signatures: DataFrame, tables: SignTables, hot_buckets: DataFrame
) -> DataFrame:
    """Replicate each bucket member to every ``tile`` (pair of blocks) that it belongs to.

    ``side`` is 0 when a block is paired with itself, otherwise 1 or -1. A bucket that is not oversized
    is a single block. The blocks of a bucket's largest clique are never paired with each other.
    """
    sizes = (
        _assign_buckets(signatures, tables, hot_buckets)
        .groupBy("bucket", "hub")
        .agg(count("*").alias("n"))
    )
    largest_clique = expr(
        f"max(struct(if(hub = {_NO_HUB}, 0, n) AS n, nullif(hub, {_NO_HUB}) AS hub)) AS clique"
    )
    layouts = (
        sizes.groupBy("bucket")
        .agg(largest_clique, F.sum("n").alias("total"))
        .selectExpr(
            "bucket",
            "clique.hub AS bulk_hub",
            f"ceil(clique.n / {NODES_PER_BLOCK}) AS n_bulk",
            f"ceil((total - clique.n) / {NODES_PER_BLOCK}) AS n_rest",
        )
    )
    members = lookup_join(
        _assign_buckets(signatures, tables), layouts, ["bucket"], col("node"), "left"
    )
    paired = (
        members.fillna({"n_bulk": 0, "n_rest": 1})
        .filter("n_rest > 0")
        .selectExpr(
            "*",
            "if(hub = bulk_hub, n_rest + pmod(xxhash64(node), n_bulk), pmod(xxhash64(node), n_rest)) AS block",
            "explode(sequence(0L, n_rest + if(hub = bulk_hub, 0, n_bulk) - 1)) AS other",
        )
    )
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    return paired.selectExpr(
        tile_expr,
        "`table`",
        "int(signum(block - other)) AS side",
        "node",
        "hub",
        "signs",
    )


def _find_verified_links(
    tiles: DataFrame, nodes: DataFrame, tables: SignTables, closeness: Closeness
) -> DataFrame:
    n_partitions = get_parallelism(tiles.sparkSession)
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in tiles.dtypes)
    candidates = map_groups(
        tiles.repartition(n_partitions, "tile"),
        "tile",
        partial(_filter_candidate_rows, tables),
        schema,
    )
    with_vectors = (
        stage(candidates)
        .join(nodes.drop("digest"), "node")
        .repartition(n_partitions, "tile")
    )
    verify = partial(_verify_candidates, tables, closeness.min_cosine)
    return map_groups(
        with_vectors,
        "tile",
        verify,
        "node bigint, n_links bigint, first_id bigint, root bigint",
    )


def _assign_groups(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    linked_nodes = (
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(nodes, "node")
    )
    members = stage(
        lookup_join(
            rows.drop("vector"),
            linked_nodes.select("digest", "first_id", "n_links"),
            ["digest"],
            col("vec_id"),
            "left",
        ).drop("digest")
    )
    roots = connected_components(
        links.select("first_id", "root").union(
            members.select("vec_id", "first_id").dropna()
        )
    )
    return members.join(
        roots.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("root", "vec_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def _compute_signatures(tables: SignTables, vectors: pa.ListArray) -> dict:
    signatures = tables.signs(_rescale_vectors(vectors, tables))
    return {
        "signs": to_list_array(
            SIGNATURE_WORDS * np.arange(len(signatures) + 1), signatures.ravel()
        )
    }


def _iter_candidate_pairs(
    tables: SignTables, tiles: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice of each tile with candidates, and its pairs as indices into it. No pair is repeated."""
    signatures = to_matrix(tiles["signs"].combine_chunks(), SIGNATURE_WORDS)
    table, side, hub = (tiles[name].to_numpy() for name in ("table", "side", "hub"))
    bounds = pairwise(run_offsets(tiles["tile"].to_numpy()))
    for rows in (slice(start, end) for start, end in bounds if end - start > 1):
        left, right = tables.new_candidates(signatures[rows], table[rows.start])
        if len(left):
            in_same_clique = (hub[rows][left] == hub[rows][right]) & (
                hub[rows][left] != _NO_HUB
            )
            should_compare = (side[rows][left] == -side[rows][right]) & ~in_same_clique
            yield rows, left[should_compare], right[should_compare]


def _filter_candidate_rows(tables: SignTables, tiles: pa.Table) -> Iterator[dict]:
    has_candidate = np.zeros(len(tiles), bool)
    for rows, left, right in _iter_candidate_pairs(tables, tiles):
        has_candidate[rows][left] = has_candidate[rows][right] = True
    yield {
        name: tiles[name].filter(has_candidate).combine_chunks()
        for name in tiles.column_names
    }


def _verify_candidates(
    tables: SignTables, min_cosine: float, tiles: pa.Table
) -> Iterator[dict]:
    vectors = _rescale_vectors(tiles["vector"].combine_chunks(), tables)
    n_copies = tiles["n_copies"].to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for rows, left, right in _iter_candidate_pairs(tables, tiles):
        is_link = _cosines(vectors[rows], vectors[rows])[left, right] >= min_cosine
        left, right = left[is_link], right[is_link]
        np.add.at(
            n_links[rows],
            np.append(left, right),
            n_copies[rows][np.append(right, left)],
        )
        roots[rows] = rows.start + union_find(
            np.arange(rows.stop - rows.start), left, right
        )
    linked_rows = np.flatnonzero(n_links)
    ids = tiles["first_id"].to_numpy()
    node_ids = tiles["node"].to_numpy()[linked_rows]
    yield {
        "node": node_ids,
        "n_links": n_links[linked_rows],
        "first_id": ids[linked_rows],
        "root": ids[roots[linked_rows]],
    }


def _rescale_vectors(vectors: pa.ListArray, tables: SignTables) -> np.ndarray:
    """Convert to doubles and scale each vector by a power of two, so squares stay in range and cosines are unchanged."""
    matrix = to_matrix(vectors, len(tables.planes)).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (
        one
        @ other.T
        / np.sqrt(np.outer((one * one).sum(axis=1), (other * other).sum(axis=1)))
    )
