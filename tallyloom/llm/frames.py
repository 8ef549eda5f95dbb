"""Running array code on the columns of a DataFrame, and keeping intermediate tables small."""

from collections.abc import Callable, Iterable, Iterator
from contextvars import copy_context
from functools import wraps
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import (
    split_by_size,
    run_offsets,
    to_struct_array,
    value_sizes,
)
from tallyloom.session import ship_package
from tallyloom.staging import stage, staging_scope

SLICE_SIZE = 400_000


def with_arrow_columns(
    frame: DataFrame, compute: Callable[..., dict], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns by name for Arrow arrays of the ``inputs``.

    It is called on slices in which the first input has about `SLICE_SIZE` bytes or list elements.
    Only the inputs travel to Python.
    """
    ship_package()
    fields = StructType.fromDDL(schema)
    result_type = to_arrow_type(fields)

    def in_slices(*columns: pa.Array) -> pa.Array:
        ranges = split_by_size(value_sizes(columns[0]), SLICE_SIZE)
        results = [
            compute(*(column[start:end] for column in columns)) for start, end in ranges
        ]
        _release_freed_memory()
        return pa.concat_arrays(
            [to_struct_array(**result).cast(result_type) for result in results]
        )

    name = unique_column_name(frame, "computed")
    # Marked as nondeterministic only so that the optimizer never copies the call into a filter.
    packed = frame.withColumn(
        name, arrow_udf(in_slices, fields).asNondeterministic()(*inputs)
    )
    return packed.withColumns(
        {field: packed[name][field] for field in fields.names}
    ).drop(name)


def map_partitions(
    frame: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Replace a task's rows by those that ``convert`` yields, as columns by name, for its non-empty batches."""
    ship_package()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in convert(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns).cast(arrow_schema)
        _release_freed_memory()

    return frame.mapInArrow(convert_all, schema)


def map_batches(
    frame: DataFrame, convert: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Replace each batch of rows by those that ``convert`` yields, as columns by name."""
    return map_partitions(
        frame, lambda batches: chain.from_iterable(map(convert, batches)), schema
    )


def map_groups(
    frame: DataFrame,
    key: str,
    convert: Callable[[pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """`map_batches` on batches that hold whole groups, sorted by the integer ``key``.

    The caller partitions ``frame`` by that key and bounds the size of a group. Many small groups
    share a call.
    """

    def convert_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return chain.from_iterable(map(convert, _rebatch_by_group(batches, key)))

    return map_partitions(frame.sortWithinPartitions(key), convert_groups, schema)


def settled(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function so that its result is staged and the tables it staged on the way are removed."""

    @wraps(build)
    def build_and_settle(*args, **kwargs) -> DataFrame:
        callers_scope = copy_context()
        with staging_scope():
            return callers_scope.run(stage, build(*args, **kwargs).select("*"))

    return build_and_settle


def unique_column_name(frame: DataFrame, name: str) -> str:
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def row_key() -> Column:
    """Hashes of a document's id and text: never null, and shared only by repeated rows."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = run_offsets(batch[key].to_numpy())[-2]
        if last_start or (held and held[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.Table.from_batches(held)


def _release_freed_memory() -> None:
    """Workers outlive their tasks, and Arrow's and numpy's allocators would each keep the most they ever held."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
