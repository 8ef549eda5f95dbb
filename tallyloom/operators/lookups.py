"""Key lookups in a large Parquet table, at a cost that scales with the batch size rather than the table size.

The table is written sorted by key, in small pages. Parquet stores min/max statistics for every row
group and page, and Spark pushes down the batch's keys as equality predicates. Each key therefore reads
one page, regardless of how the keys are distributed, and a key outside the stored range reads none.
"""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    substring,
    unix_date,
    width_bucket,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from tallyloom.functions.columns import column, quoted
from tallyloom.staging import is_staged_within

ROWS_PER_PAGE = 64
ROW_GROUP_BYTES = 8 << 20
INDEXED_KEY_BYTES = 1024

# Keys are embedded in the query plan, and a scan's filter must fit into one generated method. A batch
# that exceeds the key or scan limit falls back to `build_range_filter`.
MAX_KEYS = 1 << 15
MAX_SCANS = 16
COMPARISONS_PER_SCAN = 512
MAX_COVERING_RANGES = 64

# Approximate minimum page size. Point lookups save nothing once there is a key for every page.
PAGE_BYTES = 512
SMALL_TABLE_BYTES = 1 << 20

_PRUNABLE_TYPES = IntegralType | DecimalType | StringType | DateType
_MAX_IN_LIST_SIZE = 128
_SETS_PER_SCAN = 32


def sort_by_key(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows globally so that rows with the same key are stored together."""
    sort_cols = list(map(column, order))
    if is_staged_within(df, SMALL_TABLE_BYTES):
        return df.coalesce(1).sortWithinPartitions(*sort_cols)
    return df.orderBy(*sort_cols)


def lookup_write_options(keys: Sequence[str]) -> dict[str, object]:
    """Return Parquet write options for a table that is looked up by ``keys``.

    Dictionary encoding is disabled for the key columns, since the dictionary would be decoded once per key.
    """
    return {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        "parquet.columnindex.truncate.length": INDEXED_KEY_BYTES,
        **{f"parquet.enable.dictionary#{key}": False for key in keys},
    }


def prune_by_keys(
    table_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Return all ``table_df`` rows whose ``keys`` occur in ``batch_df``, and as few others as pushdown filters allow.

    Join the result to ``batch_df`` for exact matches. The optional ``table_bytes`` only affects the choice of plan.
    """
    key_types = {
        key: table_df.schema[key].dataType
        for key in keys
        if isinstance(table_df.schema[key].dataType, _PRUNABLE_TYPES)
    }
    if not key_types:
        return table_df
    in_list_size, keys_per_scan = _get_filter_limits(
        table_df.sparkSession, len(key_types)
    )
    max_lookup_keys = min(
        MAX_KEYS,
        MAX_SCANS * keys_per_scan,
        MAX_KEYS if table_bytes is None else table_bytes // PAGE_BYTES,
    )
    keys_df = batch_df.select(
        *(
            column(key).try_cast(data_type).alias(key)
            for key, data_type in key_types.items()
        )
    )
    distinct_keys_df = (
        keys_df.toDF(*(f"key{i}" for i in range(len(key_types)))).dropna().distinct()
    )
    limited_keys_df = distinct_keys_df.orderBy(*distinct_keys_df.columns).limit(
        max_lookup_keys + 1
    )
    literals = limited_keys_df.select(
        *map(_to_sql_literal, distinct_keys_df.columns, key_types.values())
    ).collect()
    if len(literals) > max_lookup_keys:
        is_small = table_bytes is not None and table_bytes <= SMALL_TABLE_BYTES
        return (
            table_df
            if is_small
            else table_df.filter(build_range_filter(keys_df, next(iter(key_types))))
        )
    scans = [
        table_df.filter(_build_key_predicate(list(key_types), chunk, in_list_size))
        for chunk in batched(literals, keys_per_scan)
    ]
    return reduce(DataFrame.union, scans) if scans else table_df.limit(0)


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges that covers every ``key`` in ``df`` and enables Parquet data skipping.

    Outlier keys, such as those of late-arriving rows, get their own ranges.
    """
    data_type = df.schema[key].dataType
    key_col = column(key)
    keys_df = df.filter(key_col.isNotNull()).select(key_col.alias("key"))
    bucket = (
        _prefix_bucket(keys_df)
        if isinstance(data_type, StringType)
        else _equal_width_bucket(keys_df, data_type)
    )
    ranges_df = keys_df.groupBy(bucket).agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )
    bounds = ranges_df.select(
        _to_sql_literal("low", data_type), _to_sql_literal("high", data_type)
    ).collect()
    return expr(
        _balanced_or(
            [
                f"{quoted(key)} >= {low} AND {quoted(key)} <= {high}"
                for low, high in bounds
            ]
            or ["false"]
        )
    )


def _equal_width_bucket(keys: DataFrame, kind: DataType) -> Column:
    """Assign a numeric or date ``key`` to one of `MAX_COVERING_RANGES` equal-width buckets from min to max."""
    numeric_key = (unix_date("key") if isinstance(kind, DateType) else col("key")).cast(
        "double"
    )
    low, high = (
        lit(bound).cast("double")
        for bound in keys.agg(F.min(numeric_key), F.max(numeric_key)).first()
    )
    return width_bucket(numeric_key, low, high, MAX_COVERING_RANGES)


def _prefix_bucket(keys: DataFrame) -> Column:
    """Bucket a string ``key`` by the longest prefix with at most `MAX_COVERING_RANGES` distinct values.

    The key ranges of the buckets never overlap.
    """

    def has_too_many_prefixes(length: int) -> bool:
        return (
            keys.select(substring("key", 1, length)).distinct().count()
            > MAX_COVERING_RANGES
        )

    max_length = min(
        keys.agg(F.max(F.length("key"))).first()[0] or 0, INDEXED_KEY_BYTES
    )
    return substring(
        "key", 1, bisect_left(range(1, max_length + 1), True, key=has_too_many_prefixes)
    )


def _get_filter_limits(spark: SparkSession, n_columns: int) -> tuple[int, int]:
    """Return the maximum number of keys per IN list and per scan.

    Above the session's pushdown threshold, Parquet prunes only by a list's min and max. A list long enough
    to be converted to a hash set counts as one comparison, so a session that allows such lists needs fewer scans.
    """
    in_list_size = min(
        max(int(spark.conf.get("spark.sql.parquet.pushdown.inFilterThreshold")), 1),
        _MAX_IN_LIST_SIZE,
    )
    uses_in_set = n_columns == 1 and in_list_size > int(
        spark.conf.get("spark.sql.optimizer.inSetConversionThreshold")
    )
    return in_list_size, (
        _SETS_PER_SCAN * in_list_size
        if uses_in_set
        else max(COMPARISONS_PER_SCAN // n_columns, 1)
    )


def _to_sql_literal(name: str, kind: DataType) -> Column:
    """Render a column's value as a SQL literal. Hex encoding keeps the parser from interpreting special characters."""
    if isinstance(kind, IntegralType):
        return col(name).cast("string")
    string_literal = concat(
        lit("string(X'"), F.hex(col(name).cast("string")), lit("')")
    )
    return (
        string_literal
        if isinstance(kind, StringType)
        else format_string(f"CAST(%s AS {kind.simpleString()})", string_literal)
    )


def _build_key_predicate(
    keys: Sequence[str], points: Sequence[Sequence[str]], in_list_size: int
) -> str:
    """Build a predicate matching any of the sorted key tuples in ``points``.

    It uses equality on the leading key columns and short IN lists on the last one.
    """
    predicates = []
    for prefix, group in groupby(points, lambda point: point[:-1]):
        equalities = [f"{quoted(key)} = {value}" for key, value in zip(keys, prefix)]
        in_lists = batched((point[-1] for point in group), in_list_size)
        predicates += [
            " AND ".join([*equalities, f"{quoted(keys[-1])} IN ({', '.join(values)})"])
            for values in in_lists
        ]
    return _balanced_or(predicates)


def _balanced_or(predicates: Sequence[str]) -> str:
    """Combine predicates with OR as a balanced tree, since a chain of thousands would overflow the JVM stack."""
    mid = len(predicates) // 2
    return (
        f"({_balanced_or(predicates[:mid])}) OR ({_balanced_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )
