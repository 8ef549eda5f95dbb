"""Compute connected components from an edge list, or from edges discovered within candidate groups."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import run_offsets
from tallyloom.llm.frames import map_groups
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

LINKS_PER_TASK = 500_000
BUCKETS_PER_BLOCK = 16
MAX_OPEN_BLOCKS = 4

# Takes the payloads and offsets of a batch of tiles, and yields edges as two arrays of row indices.
EdgeFinder = Callable[[pa.Array, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

_EDGES_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum id, ``root``. Roots are omitted.

    In each iteration, a task contracts a bounded bucket of edges into stars, looking one hop ahead
    to halve path lengths. Edges are partitioned by their larger endpoint, which avoids skew at the
    root of a giant component.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = stage(oriented_edges.filter("node != root"))
    n_buckets = math.ceil(edges.count() / LINKS_PER_TASK)
    if n_buckets == 0:
        return edges
    edges = _contract_edges(
        _assign_buckets(edges, n_buckets, "node", "root"), n_buckets
    )
    while n_buckets > 1:
        parents = stage(
            edges.groupBy("node").agg(
                F.min("root").alias("root"), count("*").alias("n_roots")
            )
        )
        local_edges = _assign_buckets(
            edges, math.ceil(edges.count() / LINKS_PER_TASK), "node"
        )
        parent_lookups = local_edges.select(
            "share", col("root").alias("node"), lit(False).alias("is_own")
        ).distinct()
        next_hop_edges = stage(parent_lookups.join(parents.drop("n_roots"), "node"))
        if next_hop_edges.isEmpty() and parents.filter("n_roots > 1").isEmpty():
            break
        edges = _contract_edges(local_edges.unionByName(next_hop_edges), n_buckets)
    return edges


@dataclass(frozen=True)
class Linker:
    """Find edges between members of the same group and return their `connected_components`.

    Members have columns ``group``, ``node`` and ``load``; ``payloads`` has ``node`` and ``payload``. Members are
    compared within tasks, in tiles of one or two blocks of roughly ``block_load`` each, and each task emits only
    a spanning forest of its edges. Every pair that could change a component is compared.
    """

    payloads: DataFrame
    find_links: EdgeFinder
    block_load: int

    def within_groups(
        self, members: DataFrame, link_fragmented: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute the connected components of the edges found within each group.

        A group that fits in one bucket (a fraction of a block) is a single tile. A larger group is hashed into
        buckets twice with different seeds, which connects most of a group of near-duplicates at linear cost,
        in many small tasks. `across_components` handles the remainder.
        """
        n_buckets = ceil(F.sum("load") * BUCKETS_PER_BLOCK / self.block_load).alias(
            "n_hands"
        )
        group_sizes = members.groupBy("group").agg(count("*").alias("n"), n_buckets)
        members = stage(
            members.join(stage(group_sizes.filter("n > 1").drop("n")), "group")
        )
        components = connected_components(self._forest(_initial_tiles(members)))
        return self.across_components(
            members.filter("n_hands > 1"), components, link_fragmented
        )

    def across_components(
        self,
        members: DataFrame,
        components: DataFrame,
        link_fragmented: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Compare the members outside each group's largest known component with all other members of the group.

        The cost is linear as long as those members fit in a few blocks. Otherwise the group is *fragmented*: if
        ``link_fragmented`` is given, it receives the members, with their component as ``label``, and returns their edges.
        """
        labeled = stage(
            members.join(components, "node", "left").withColumn(
                "label", coalesce("root", "node")
            )
        )
        layouts = stage(_plan_block_layouts(labeled, self.block_load))
        max_remaining_blocks = layouts.agg(F.max("n_rest")).first()[0]
        if max_remaining_blocks is None:
            return components
        if link_fragmented and max_remaining_blocks > MAX_OPEN_BLOCKS:
            is_fragmented = col("n_rest") > MAX_OPEN_BLOCKS
            fragmented = labeled.join(
                layouts.filter(is_fragmented), "group", "left_semi"
            )
            components = components.union(link_fragmented(stage(fragmented)))
            layouts = layouts.filter(~is_fragmented)
        return connected_components(
            components.union(self._forest(_build_pending_tiles(labeled, layouts)))
        )

    def _forest(self, tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(self.payloads, "node").select(
            explode("tiles").alias("tile"), "label", "payload"
        )
        partitioned = tiles.repartition(
            get_parallelism(tile_assignments.sparkSession), "tile"
        )
        return map_groups(
            partitioned,
            "tile",
            partial(_link_within_tiles, self.find_links),
            _EDGES_SCHEMA,
        )


def _initial_tiles(members: DataFrame) -> DataFrame:
    def bucket_key(seed: int) -> Column:
        return xxhash64(
            "group", lit(seed), pmod(xxhash64("group", "node", lit(seed)), "n_hands")
        )

    tiles = when(col("n_hands") > 1, array(bucket_key(0), bucket_key(1))).otherwise(
        array(xxhash64("group"))
    )
    return members.select("node", col("node").alias("label"), tiles.alias("tiles"))


def _plan_block_layouts(labeled: DataFrame, block_load: int) -> DataFrame:
    """For each multi-component group, return its largest component and the block counts for it and the remainder.

    The largest component's blocks are sized to match the remainder, so a few unmerged members yield many small tiles.
    """
    component_loads = labeled.groupBy("group", "label").agg(F.sum("load").alias("load"))
    group_loads = component_loads.groupBy("group").agg(
        F.max(struct("load", "label")).alias("bulk"), F.sum("load").alias("total")
    )
    block_load_expr = f"least(greatest(total - bulk.load, {block_load / BUCKETS_PER_BLOCK}), {block_load})"
    return group_loads.filter("total > bulk.load").selectExpr(
        "group",
        "bulk.label AS bulk_label",
        f"bigint(ceil(bulk.load / {block_load_expr})) AS n_bulk",
        f"ceil((total - bulk.load) / {block_load}) AS n_rest",
    )


def _build_pending_tiles(labeled: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build a tile per block pair in a group, except within its largest component. A tile compares all its members."""
    block_expr = "IF(label = bulk_label, n_rest + pmod(xxhash64(node), n_bulk), pmod(xxhash64(node), n_rest))"
    other_blocks_expr = "array_remove(sequence(0L, n_rest + IF(label = bulk_label, 0, n_bulk) - 1), block)"
    tiles = f"transform({other_blocks_expr}, other -> xxhash64(group, least(block, other), greatest(block, other))) AS tiles"
    return (
        labeled.join(layouts, "group")
        .withColumn("block", expr(block_expr))
        .selectExpr("node", "label", tiles)
    )


def _link_within_tiles(find_links: EdgeFinder, tiles: pa.Table) -> Iterator[dict]:
    labels, label_indices = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    for left, right in find_links(
        tiles["payload"].combine_chunks(), run_offsets(tiles["tile"].to_numpy())
    ):
        roots = union_find(roots, label_indices[left], label_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    yield {"node": labels[non_roots], "root": labels[roots[non_roots]]}


def _assign_buckets(edges: DataFrame, n_buckets: int, *by: str) -> DataFrame:
    return edges.withColumns(
        {"share": pmod(xxhash64(*by), lit(n_buckets)), "is_own": lit(True)}
    )


def _contract_edges(edges: DataFrame, n_buckets: int) -> DataFrame:
    partitioned = edges.repartition(
        min(n_buckets, get_parallelism(edges.sparkSession)), "share"
    )
    return stage(
        map_groups(partitioned, "share", _emit_star_edges, _EDGES_SCHEMA).distinct()
    )


def _emit_star_edges(shares: pa.Table) -> Iterator[dict]:
    """Connect both endpoints of each local edge to the minimum id reachable within the task."""
    endpoints = np.concatenate([shares["node"].to_numpy(), shares["root"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = union_find(np.arange(len(ids)), *indices.reshape(2, -1))
    local_nodes = np.unique(indices[np.tile(shares["is_own"].to_numpy(), 2)])
    non_roots = local_nodes[roots[local_nodes] != local_nodes]
    yield {"node": ids[non_roots], "root": ids[roots[non_roots]]}


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the edges and return the updated ``roots``. Each set's root is its smallest member."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
