"""Candidate pruning for set-similarity joins on large groups, with no false negatives.

Pages that share a template are all candidates for each other, though few are near-duplicates. Sort
every set's elements in one global order, rarest first. The overlap of two sets is bounded by the
elements each has left from their first common element on, so similar sets must share an element in
their prefixes (prefix and positional filtering: Xiao, Wang, Lin and Yu, 2008). Template elements sort
last and generate no candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from tallyloom.llm.arrays import flatten_bytes, to_list_array
from tallyloom.llm.frames import with_arrow_columns
from tallyloom.operators.joins import lookup_join
from tallyloom.staging import stage


def prefix_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``group`` and ``node`` rows such that any two sets with at least ``percent`` Jaccard similarity share a group.

    ``sets`` has the columns ``node`` and ``payload``, the set's distinct 64-bit elements. A group's id is
    the node of its smallest set, which the other members are most likely to be similar to.
    """
    unpacked_df = with_arrow_columns(
        sets, _unpack_elements, "elements array<bigint>", "payload"
    )
    elements = unpacked_df.selectExpr(
        "node",
        "hash(payload) AS variant",
        "bigint(size(elements)) AS size",
        "explode(elements) AS element",
    )
    shared_df = lookup_join(
        elements,
        elements.groupBy("element").count().filter("count > 1"),
        ["element"],
        col("node"),
    )
    n_remaining = row_number().over(
        Window.partitionBy("node", "variant").orderBy(desc("count"), "element")
    )
    prefix_df = shared_df.withColumn("n_left", n_remaining.cast("bigint")).filter(
        f"100 * n_left >= {percent} * size"
    )
    # Upper bound on the size of a similar set, assuming this is the pair's first common element.
    max_size_expr = f"{100 + percent} * n_left div {percent} - size AS reach"
    prefix_df = stage(prefix_df.selectExpr("element", "node", "size", max_size_expr))

    # For the smaller set of a similar pair, that bound is at least its own size.
    element_bounds = (
        prefix_df.filter("reach >= size")
        .groupBy("element")
        .agg(
            F.min(struct("size", "node")).alias("smallest"),
            F.max("reach").alias("widest"),
        )
    )
    candidates = lookup_join(
        prefix_df, element_bounds, ["element"], col("node")
    ).filter("reach >= smallest.size AND size <= widest")
    return candidates.selectExpr("smallest.node AS group", "node").distinct()


def _unpack_elements(payloads: pa.Array) -> dict:
    data, offsets = flatten_bytes(payloads)
    return {"elements": to_list_array(offsets // 8, data.view(np.int64))}
