"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Spark's built-in reader either splits a file and breaks multiline records, or reads the whole file
in one task. Here each block first computes its ending quote state for both possible starting states,
outside and inside a quoted field. Running aggregates over those flags give each block's actual starting
state and the number of records before it. Only records that span block boundaries are shuffled.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    every,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
)

from tallyloom.folders import HadoopPath, arrow_location
from tallyloom.functions import csv_text
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import with_group_windows, running_max, running_sum
from tallyloom.session import ship_package, get_parallelism
from tallyloom.staging import stage

BLOCK_BYTES = 4 << 20

# A Spark row must be under 2 GiB, and it stores a record three times: as text, as cells and as values.
MAX_RECORD_BYTES = 680 << 20

_BLOCK = ["file_name", "place"]
_RECORD = ["file_name", "row_no"]
_REST_OF_LINE_PATTERN = re.compile(rb"[^\r\n]*+[\r\n]?")


def read_records(
    files: DataFrame,
    path: str,
    separator: str = ",",
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Read the CSV records of ``files``, a subset of the `read_files` result for ``path``.

    Returns ``file_name``, a 0-based ``row_no``, ``record``, ``is_utf8`` and ``fragment_no``.
    Invalid UTF-8 bytes become replacement characters, and ``is_utf8`` is false for their block.
    A complete record has ``fragment_no`` 0. A record larger than ``max_record_bytes`` (by default, the
    most a row can hold) is not reassembled: it gets one row per fragment, numbered in ascending order from 1.
    """
    block_offsets = files.selectExpr(
        "file_name",
        f"explode(sequence(0L, greatest(length - 1, 0), {BLOCK_BYTES})) AS place",
    )
    blocks = stage(
        _assign_record_numbers(
            stage(
                _compute_quote_flags(_load_block_text(block_offsets, path), separator)
            )
        )
    )
    blocks_with_fragments = blocks.filter("starts_inside OR ends_inside")
    complete_records = _split_block_records(blocks, path, separator).filter(
        "NOT is_fragment"
    )
    complete_records = complete_records.selectExpr(
        *_RECORD, "record", "is_utf8", "0L AS fragment_no"
    )
    if blocks_with_fragments.isEmpty():
        return complete_records
    fragments = stage(
        _split_block_records(blocks_with_fragments, path, separator).filter(
            "is_fragment"
        )
    )
    return complete_records.union(
        _merge_fragments(fragments, max_record_bytes or MAX_RECORD_BYTES)
    )


def _compute_quote_flags(blocks: DataFrame, separator: str) -> DataFrame:
    text = col("text")
    text_inside_quote = concat(lit('"'), text)
    return blocks.select(
        *_BLOCK,
        csv_text.ends_inside_quotes(text, separator).alias("opens"),
        csv_text.ends_inside_quotes(text_inside_quote, separator).alias("stays_open"),
        F.size(csv_text.records(text, separator)).alias("n_if_outside"),
        (F.size(csv_text.records(text_inside_quote, separator)) - 1).alias(
            "n_if_inside"
        ),
    )


def _assign_record_numbers(quote_flags: DataFrame) -> DataFrame:
    """Compute whether each block starts and ends inside a quoted field, and the number of its first record.

    A block either preserves the quote state, toggles it, or resets it to a fixed value regardless of
    the starting state. The state after a block is therefore the value set by the most recent reset,
    inverted once for each toggling block since then.
    """
    file_window = ["file_name"], ["place"]
    with_flip_counts = with_group_windows(
        quote_flags,
        *file_window,
        flips=running_sum(expr("int(opens AND NOT stays_open)")),
    )
    state_reset = expr(
        "if(opens = stays_open, struct(place, int(opens) + flips AS parity), NULL)"
    )
    next_block_states = with_group_windows(
        stage(with_flip_counts), *file_window, known=running_max(state_reset)
    ).selectExpr(
        "file_name",
        f"place + {BLOCK_BYTES} AS place",
        "(coalesce(known.parity, 0) + flips) % 2 = 1 AS starts_inside",
    )
    block_states = (
        quote_flags.join(next_block_states, _BLOCK, "left")
        .fillna(False, ["starts_inside"])
        .selectExpr(
            *_BLOCK,
            "starts_inside",
            "if(starts_inside, stays_open, opens) AS ends_inside",
            "if(starts_inside, n_if_inside, n_if_outside) AS n_begun",
        )
    )
    with_record_counts = with_group_windows(
        stage(block_states), *file_window, so_far=running_sum("n_begun")
    )
    return with_record_counts.selectExpr(
        "* EXCEPT (n_begun, so_far)",
        "so_far - n_begun - int(starts_inside) AS first_row",
    )


def _split_block_records(blocks: DataFrame, path: str, separator: str) -> DataFrame:
    """Split each block into records. The first and last may be fragments of records that span blocks."""
    records = csv_text.records(
        expr("""if(starts_inside, '"' || text, text)"""), separator
    )
    with_records = _load_block_text(blocks, path).withColumns(
        {"records": records, "is_utf8": is_valid_utf8("text")}
    )
    return (
        with_records.withColumn("n_records", F.size("records"))
        .selectExpr("*", "posexplode(records)")
        .selectExpr(
            *_BLOCK,
            "first_row + pos AS row_no",
            "if(starts_inside AND pos = 0, substr(col, 2), col) AS record",
            "is_utf8",
            "(starts_inside AND pos = 0) OR (ends_inside AND pos = n_records - 1) AS is_fragment",
        )
    )


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    is_within_limit = F.sum(octet_length("record")) <= max_bytes
    size_checks = fragments.groupBy(*_RECORD).agg(
        is_within_limit.alias("fits"), F.min("place").alias("first_place")
    )
    with_size_checks = lookup_join(fragments, size_checks, _RECORD, col("place"))
    record = expr("listagg(record) WITHIN GROUP (ORDER BY place)")
    merged_records = (
        with_size_checks.filter("fits")
        .groupBy(*_RECORD)
        .agg(record, every("is_utf8"), lit(0))
    )
    fragment_no = f"(place - first_place) div {BLOCK_BYTES} + 1"
    return merged_records.union(
        with_size_checks.filter("NOT fits").selectExpr(
            *_RECORD, "record", "is_utf8", fragment_no
        )
    )


def _load_block_text(blocks: DataFrame, path: str) -> DataFrame:
    ship_package()
    source = HadoopPath(blocks.sparkSession, path)
    folder_uri = source.uri if source.is_folder() else source.uri.rpartition("/")[0]
    schema = blocks.withColumn("text", lit(None).cast("binary")).schema
    repartitioned = blocks.repartition(get_parallelism(blocks.sparkSession), *_BLOCK)
    raw_blocks = repartitioned.mapInArrow(
        partial(_read_blocks, folder_uri, BLOCK_BYTES), schema
    )
    return raw_blocks.withColumn("text", col("text").cast("string"))


def _read_blocks(
    folder_uri: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = arrow_location(folder_uri)
    for batch in batches:
        for i, (file_name, offset) in enumerate(
            zip(*(batch[key].to_pylist() for key in _BLOCK))
        ):
            with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
                lines = _read_lines_in_range(stream, offset, offset + size)
            yield batch[i : i + 1].append_column("text", pa.array([lines], pa.binary()))


def _read_lines_in_range(stream: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that start in a byte range, preserving line endings. Both CR and LF end a line."""
    stream.seek(max(start - 1, 0))
    lines = bytearray(stream.read(end - stream.tell()))
    if start:
        del lines[: _REST_OF_LINE_PATTERN.match(lines).end()]
    while lines and lines[-1] not in b"\r\n" and (chunk := stream.read(1 << 16)):
        lines += _REST_OF_LINE_PATTERN.match(chunk)[0]
    return bytes(lines if start else lines.removeprefix(BOM_UTF8))
