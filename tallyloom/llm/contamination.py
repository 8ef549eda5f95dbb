"""Detect benchmark contamination in documents, including reformatted, edited or partially quoted text.

Matching is case-insensitive and considers only letters and digits. The benchmark is broadcast to the
executors as a `PassageIndex`, so documents are searched in a single scan without a shuffle.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyloom.llm.arrays import to_list_array, strings, to_struct_array
from tallyloom.llm.frames import row_key, unique_column_name, with_arrow_columns
from tallyloom.llm.passages import PassageIndex, MatchConfig
from tallyloom.staging import stage

# Maximum benchmark characters per index. An index of this size takes about 350 MB in each Python worker.
BENCHMARK_CHARS_PER_PASS = 1 << 25

_LEAKS_SCHEMA = "array<struct<item_id bigint, start bigint, end bigint, edits int, coverage double>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    index_chars: int | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag and sorted ``leaks``, one per matching ``benchmark`` row (``item_id``, ``text``).

    A leak spans from the ``start`` of the item's first matching passage to the ``end`` of its last,
    in code points. ``edits`` is the minimum edit distance over those passages, and ``coverage`` is the
    fraction of the item's passages that match.

    Every item containing a letter or digit is searched for, however short, so exclude bare answers such
    as "Yes" from the benchmark. Null texts on either side never match, and benchmark rows are deduplicated.
    Each document is checked independently on its full text, even if its id is null or duplicated.

    A benchmark larger than ``index_chars`` characters (default `BENCHMARK_CHARS_PER_PASS`) is split into
    shards, each needing its own index and scan. Set it as high as executor memory allows.
    """
    leaks_col = unique_column_name(documents, "found")
    with_leaks_df = _with_leaks(documents, leaks_col, benchmark, tolerance, index_chars)
    leaks = array_sort(array_distinct(leaks_col))
    return with_leaks_df.withColumns(
        {"contaminated": size(leaks_col) > 0, "leaks": leaks}
    ).drop(leaks_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    index_chars: int | None = None,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    leaks_col = unique_column_name(documents, "found")
    return (
        _with_leaks(documents, leaks_col, benchmark, tolerance, index_chars)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    tolerance: MatchConfig,
    index_chars: int | None,
) -> DataFrame:
    """Add each row's leaks as the column ``name``. Leaks from additional passes are joined back by row key."""
    items_df = stage(
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .dropna(subset="text")
        .distinct()
    )
    n_chars = items_df.agg(F.sum(length("text"))).first()[0] or 1
    n_passes = math.ceil(n_chars / (index_chars or BENCHMARK_CHARS_PER_PASS))

    def search_shard(shard_id: int) -> DataFrame:
        shard = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == shard_id
        ).toArrow()
        index = PassageIndex.of(strings(shard["text"]), tolerance)
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            (index.arrays(), shard["item_id"].combine_chunks())
        )
        return with_arrow_columns(
            documents,
            partial(_find_leaks, name, tolerance, broadcast_index),
            f"{name} {_LEAKS_SCHEMA}",
            "text",
        )

    if n_passes == 1:
        return search_shard(0)
    join_key = unique_column_name(documents, "row")
    extra_leaks_col = unique_column_name(documents, "more")
    shard_dfs = (
        stage(
            search_shard(shard_id)
            .select(row_key(), explode(name))
            .toDF(join_key, extra_leaks_col)
        )
        for shard_id in range(1, n_passes)
    )
    extra_leaks_df = (
        reduce(lambda acc, df: acc.union(df), shard_dfs)
        .groupBy(join_key)
        .agg(collect_set(extra_leaks_col).alias(extra_leaks_col))
    )
    joined_df = (
        search_shard(0)
        .withColumn(join_key, row_key())
        .join(extra_leaks_df, join_key, "left")
    )
    return joined_df.withColumn(
        name, concat(name, coalesce(extra_leaks_col, array()))
    ).drop(join_key, extra_leaks_col)


def _find_leaks(
    name: str, tolerance: MatchConfig, shipped: Broadcast, texts: pa.Array
) -> dict:
    """Search each text against the broadcast index and aggregate the matching passages by benchmark item."""
    index_arrays, item_ids = shipped.value
    index = PassageIndex(tolerance, **index_arrays)
    partial_aggs = (
        _aggregate_matches(pa.table(matches), "text", "item", "passage")
        for matches in index.search(strings(texts))
    )
    item_matches = _aggregate_matches(
        pa.concat_tables(partial_aggs), "text", "item"
    ).sort_by("text")
    item_indices = item_matches["item"].to_numpy()
    leaks = to_struct_array(
        item_id=item_ids.take(item_indices),
        **{
            field: item_matches[field].to_numpy() for field in ("start", "end", "edits")
        },
        coverage=item_matches["n_passages"].to_numpy()
        / index.passages_per_item[item_indices],
    )
    return {
        name: to_list_array(
            np.searchsorted(item_matches["text"].to_numpy(), np.arange(len(texts) + 1)),
            leaks,
        )
    }


def _aggregate_matches(matches: pa.Table, *keys: str) -> pa.Table:
    aggregations = [
        ("start", "min"),
        ("end", "max"),
        ("edits", "min"),
        ("passage", "count_distinct"),
    ]
    aliases = {
        "start_min": "start",
        "end_max": "end",
        "edits_min": "edits",
        "passage_count_distinct": "n_passages",
    }
    return (
        matches.group_by(list(keys), use_threads=False)
        .aggregate(aggregations)
        .rename_columns(aliases)
    )
