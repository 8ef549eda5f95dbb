"""A folder of named datasets that are committed atomically.

Every write goes to its own folder, ``<dataset>/<attempt>/``, and becomes visible once a numbered
commit file in ``_commits/`` references it. An interrupted run therefore leaves the previous results
readable, a rerun never picks up an earlier run's partial output, and nothing is overwritten or deleted.
A store supports only one writer at a time.

An incremental job writes only its new or changed rows, and looks up stored rows with `operators.lookups`.
Its folders are compacted in tiers, so their number grows logarithmically with the number of runs.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyloom.folders import HadoopPath, literal_path
from tallyloom.functions.columns import column
from tallyloom.operators.lookups import sort_by_key, lookup_write_options, prune_by_keys
from tallyloom.session import run_in_parallel, get_parallelism

PART_COLUMN = "_part"
VERSION_COLUMN = "_version"
FOLDERS_PER_TIER = 16

_ATTEMPT_ID_PATTERN = re.compile("[0-9a-f]{32}")

# A DataFrame to write, or a factory for cases where building the DataFrame itself triggers Spark jobs.
FrameOrFactory = DataFrame | Callable[[], DataFrame]


class KeyedRows(NamedTuple):
    """``rows`` to be sorted for lookups by ``keys``. A secondary ``order`` lets a skewed key be split across tasks."""

    rows: FrameOrFactory
    keys: Sequence[str]
    order: Sequence[str] = ()


class Upsert(KeyedRows):
    """`KeyedRows` that replace all stored rows with the same keys. Keys must not be null."""


class Store:
    """The datasets and metadata (``facts``) of the folder's latest commit, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._commits = HadoopPath(spark, f"{self.folder}/_commits")
        self.version = self._latest_version()
        manifest = (
            json.loads(self._commits.read_file(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self.facts: dict = manifest.get("facts", {})
        self._datasets: dict[str, dict] = manifest.get("datasets", {})

    def __contains__(self, name: str) -> bool:
        return name in self._datasets

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a dataset's folders, oldest first, optionally limited to the given partitions."""
        folders = self._datasets[name]["folders"]
        return [
            f"{self.folder}/{path}"
            for path, partition in folders.items()
            if partitions is None or partition in partitions
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        return self._current(name, self._scan(name, self.paths(name, partitions))).drop(
            VERSION_COLUMN
        )

    def superseded(self, name: str) -> list[str]:
        """List a dataset's folders from earlier or interrupted runs that the latest commit does not reference."""
        active_attempts = set(
            map(_parse_attempt_id, self._datasets.get(name, {}).get("folders", ()))
        )
        attempts = filter(
            _ATTEMPT_ID_PATTERN.fullmatch,
            HadoopPath(self.spark, f"{self.folder}/{name}").names(),
        )
        return [
            f"{self.folder}/{name}/{attempt}"
            for attempt in attempts
            if attempt not in active_attempts
        ]

    def near(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return a superset of the stored rows whose keys occur in ``df``. Upserts are not yet applied."""
        paths = self.paths(name)
        return prune_by_keys(
            self._scan(name, paths),
            df,
            keys,
            sum(HadoopPath(self.spark, path).size() for path in paths),
        )

    def matching(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return the stored rows whose keys occur in ``df``. A missing dataset gives no rows, with ``df``'s schema."""
        if name not in self:
            return df.limit(0)
        matched = self.near(name, df, *keys).join(df, list(keys), "left_semi")
        return self._current(name, matched).drop(VERSION_COLUMN)

    def unseen(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the dataset."""
        return (
            df.join(self.near(name, df, *keys), list(keys), "left_anti")
            if name in self
            else df
        )

    def bucket(self, key: Column | str) -> Column:
        """Return a key's hash bucket. The bucket count is fixed by the cluster that first writes the store."""
        return pmod(
            xxhash64(key),
            lit(self.facts.setdefault("buckets", get_parallelism(self.spark))),
        )

    def by_key(self, df: DataFrame, key: str, *order: str) -> DataFrame:
        """Partition a dataset into one folder per hash bucket, so `read_key` can look up a key without a full scan.

        The sort's range partitioning splits any bucket that is too large for one task.
        """
        partition_col = self.bucket(key).alias(
            PART_COLUMN, metadata={"order": [key, *order]}
        )
        return df.select("*", partition_col).orderBy(PART_COLUMN, key, *order)

    def read_key(self, name: str, key: str, value: object) -> DataFrame:
        """Read one key's rows from a dataset bucketed with `by_key`. Scans one bucket and prunes its row groups."""
        key_literal = lit(value).cast(
            StructType.fromJson(self._datasets[name]["schema"])[key].dataType
        )
        bucket = (
            self.spark.range(1)
            .select(self.bucket(key_literal).cast("string"))
            .first()[0]
        )
        return self.read(name, {bucket}).filter(col(key) == key_literal)

    def write(
        self,
        replace: Mapping[str, FrameOrFactory | KeyedRows] | None = None,
        append: Mapping[str, FrameOrFactory | KeyedRows] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
    ) -> "Store":
        """Write datasets in parallel. Each dataset supports at most one upsert per commit."""
        run_in_parallel(
            self.spark,
            [
                *(
                    partial(self._write_dataset, name, rows, False)
                    for name, rows in (replace or {}).items()
                ),
                *(
                    partial(self._write_dataset, name, rows, True)
                    for name, rows in (append or {}).items()
                ),
                *(
                    partial(self._write_dataset, name, rows, True)
                    for name, rows in (upsert or {}).items()
                ),
            ],
        )
        return self

    def write_files(
        self, name: str, writer: Callable[[str], None], append: bool = False
    ) -> "Store":
        """Replace or append to a dataset of any format by calling ``writer`` with a new output folder."""
        attempt_path = f"{name}/{uuid.uuid4().hex}"
        writer(f"{self.folder}/{attempt_path}")
        existing_folders = (
            self._datasets[name]["folders"] if append and name in self else {}
        )
        self._datasets[name] = {"folders": existing_folders | {attempt_path: None}}
        return self

    def withdraw(self, name: str) -> None:
        """Exclude a dataset from the next commit."""
        self._datasets.pop(name, None)

    def cleared(self) -> "Store":
        """Exclude all existing datasets and ``facts`` from the next commit."""
        self._datasets, self.facts = {}, {}
        return self

    def commit(self, **facts: object) -> "Store":
        """Atomically publish all pending writes, with ``facts`` as JSON metadata such as a job's progress."""
        manifest = {
            "version": self.version + 1,
            "datasets": self._datasets,
            "facts": self.facts | facts,
        }
        self._commits.create_file(
            _commit_file_name(manifest["version"]),
            json.dumps(manifest, indent=1).encode(),
        )
        self.version, self.facts = manifest["version"], manifest["facts"]
        return self

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search. Versions have no gaps, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not HadoopPath(
                self.spark, f"{self.folder}/_commits/{_commit_file_name(version)}"
            ).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._datasets[name]["schema"])
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def _current(self, name: str, rows: DataFrame) -> DataFrame:
        """Apply upserts by keeping only the latest version of each key within ``rows``."""
        if not (keys := self._datasets[name].get("keys")):
            return rows
        latest_versions = rows.groupBy(*map(column, keys)).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        return rows.join(latest_versions, [*keys, VERSION_COLUMN], "left_semi").select(
            *map(column, rows.columns)
        )

    def _write_dataset(
        self, name: str, rows: FrameOrFactory | KeyedRows, append: bool
    ) -> None:
        source, keys, order = rows if isinstance(rows, KeyedRows) else (rows, (), ())
        df, sorted_by = source if isinstance(source, DataFrame) else source(), [
            *keys,
            *order,
        ]
        if sorted_by:
            df = sort_by_key(df, sorted_by)
        if isinstance(rows, Upsert):
            df = df.withColumn(VERSION_COLUMN, lit(self.version + 1))
        existing_dataset = self._datasets[name] if append and name in self else {}
        new_folders = self._write_folders(name, df, sorted_by)
        self._datasets[name] = {
            "schema": df.drop(PART_COLUMN).schema.jsonValue(),
            "keys": list(keys) if isinstance(rows, Upsert) else [],
            "sorted_by": sorted_by,
            "folders": existing_dataset.get("folders", {}) | new_folders,
            "n_writes": existing_dataset.get("n_writes", 0) + bool(new_folders),
        }
        if PART_COLUMN not in df.columns:
            self._merge_full_tiers(
                name,
                lambda tier_df: sort_by_key(tier_df, sorted_by or tier_df.columns[:1]),
            )
        elif new_folders:
            self._merge_full_tiers(
                name,
                lambda tier_df: self.by_key(
                    tier_df, *df.schema[PART_COLUMN].metadata["order"]
                ),
            )

    def _write_folders(
        self, name: str, df: DataFrame, sorted_by: Sequence[str]
    ) -> dict[str, str | None]:
        attempt_path = f"{name}/{uuid.uuid4().hex}"
        output_path = f"{self.folder}/{attempt_path}"
        if PART_COLUMN not in df.columns:
            df.write.options(
                **lookup_write_options(sorted_by) if sorted_by else {}
            ).parquet(output_path)
            return {attempt_path: None}
        df.write.partitionBy(PART_COLUMN).parquet(output_path)
        partition_dirs = (
            entry
            for entry in HadoopPath(self.spark, output_path).names()
            if entry.startswith(f"{PART_COLUMN}=")
        )
        return {
            f"{attempt_path}/{entry}": entry.partition("=")[2]
            for entry in partition_dirs
        }

    def _merge_full_tiers(
        self, name: str, apply_layout: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact each full tier of the newest writes into one, reapplying the layout. May cascade to higher tiers."""
        dataset = self._datasets[name]
        n_writes = dataset["n_writes"]
        while n_writes % FOLDERS_PER_TIER == 0:
            tier_attempts = list(
                dict.fromkeys(map(_parse_attempt_id, dataset["folders"]))
            )[-FOLDERS_PER_TIER:]
            older_folders = {
                path: partition
                for path, partition in dataset["folders"].items()
                if _parse_attempt_id(path) not in tier_attempts
            }
            tier_df = self._current(
                name, self._scan(name, self.paths(name)[len(older_folders) :])
            )
            dataset["folders"] = older_folders | self._write_folders(
                name, apply_layout(tier_df), dataset["sorted_by"]
            )
            n_writes //= FOLDERS_PER_TIER


def _parse_attempt_id(path: str) -> str:
    return path.split("/")[1]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
