"""Joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, struct, xxhash64

from tallyloom.operators.windows import with_group_windows, running_max
from tallyloom.session import get_parallelism
from tallyloom.staging import is_staged_within, stage

SALT_BUCKETS_PER_SLOT = 4
MAX_BROADCAST_BYTES = 4 << 20


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, broadcasting ``lookup_df`` if its staged size is small, else using `salted_join`."""
    lookup_df = stage(lookup_df)
    if is_staged_within(lookup_df, MAX_BROADCAST_BYTES):
        return skewed_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(skewed_df, lookup_df, on, salt, how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, distributing each key's ``skewed_df`` rows across buckets by ``salt``.

    A ``lookup_df`` row is replicated only to the buckets that its key actually uses, so keys with one
    salt value add no overhead. ``skewed_df`` is scanned twice, the first time only for its keys.

    Adaptive query execution is not sufficient here: by default it does not split a skewed join when
    the next step groups by the same key, and it sizes tasks by their input, regardless of how many
    rows each input row matches. The merge hint stops Spark from broadcasting exploded rows, whose
    size it underestimates.
    """
    n_partitions = get_parallelism(skewed_df.sparkSession)
    salted_keys = [*on, "_lane"]
    skewed_df = skewed_df.withColumn(
        "_lane", pmod(xxhash64(salt), lit(SALT_BUCKETS_PER_SLOT * n_partitions))
    )
    replicated_df = lookup_df.join(skewed_df.select(salted_keys).distinct(), list(on))
    return (
        skewed_df.repartition(n_partitions, *salted_keys)
        .join(replicated_df.hint("merge"), salted_keys, how)
        .drop("_lane")
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    event_id: str,
    version_id: str,
) -> DataFrame:
    """Add to each event the ``version_id`` in effect for its key at the event time, or null if there is none.

    Both sides must have the ``key`` and ``time_col`` columns. Ties between versions with the same
    timestamp go to the greatest id. Events and versions are unioned into one timeline per key, so
    the cost scales with the sum of their row counts rather than the product.
    """
    changes_df = versions_df.select(
        key, time_col, struct(time_col, version_id).alias("_version")
    )
    timeline_df = events_df.unionByName(changes_df, allowMissingColumns=True)
    # Version rows have a null event id and nulls sort first, so they precede events with the same timestamp.
    filled_df = with_group_windows(
        timeline_df,
        [key],
        [time_col, event_id, "_version"],
        _latest=running_max("_version"),
    )
    return filled_df.filter("_version IS NULL").select(
        *events_df.columns, f"_latest.{version_id}"
    )
