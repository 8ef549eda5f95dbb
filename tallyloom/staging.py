"""Stage intermediate tables in the shared folder so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyloom.folders import HadoopPath, literal_path
from tallyloom.session import fresh_folder, run_in_parallel


class _StagingDir(HadoopPath):
    """A directory named and created by this run. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession):
        self.path = fresh_folder(spark, "staged")
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


_scoped_staging_dirs: ContextVar[list[_StagingDir] | None] = ContextVar(
    "staged_in_scope", default=None
)
_staging_dirs_by_df: WeakKeyDictionary[DataFrame, _StagingDir] = WeakKeyDictionary()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` once as a Parquet table and read it back.

    This truncates the lineage, so multiple consumers share the result and executor loss causes no
    recomputation. It also gives the optimizer accurate size statistics and enables column pruning.
    """
    if frame in _staging_dirs_by_df:
        return frame
    staging_dir = _StagingDir(frame.sparkSession)
    frame.write.parquet(staging_dir.path)
    if (scoped_dirs := _scoped_staging_dirs.get()) is not None:
        scoped_dirs.append(staging_dir)
    staged = frame.sparkSession.read.schema(frame.schema).parquet(
        literal_path(staging_dir.path)
    )
    _staging_dirs_by_df[staged] = staging_dir
    return staged


def is_staged_within(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether ``frame`` came directly from `stage` and its files total at most ``max_bytes``. Runs no Spark job."""
    return (
        frame in _staging_dirs_by_df and _staging_dirs_by_df[frame].size() <= max_bytes
    )


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames in parallel."""
    return run_in_parallel(
        frames[0].sparkSession, [partial(stage, frame) for frame in frames]
    )


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables that `stage` wrote within the block or decorated function when it exits."""
    scoped_dirs: list[_StagingDir] = []
    token = _scoped_staging_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_staging_dirs.reset(token)
        for staging_dir in scoped_dirs:
            staging_dir.remove()
