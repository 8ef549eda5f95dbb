"""Build an analysis's JSON document from fragments, so its size is not limited by one task's memory.

A document has ``rows``, ``columns``, ``stats``, ``preview`` and ``charts``. Only the charts can
grow with the data, so each chart point is a separate fragment. Fragments are concatenated into
parts in parallel, and the task that writes a document only streams its parts out in order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    format_string,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    spark_partition_id,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from tallyloom.functions.aggregates import collect_sorted_structs
from tallyloom.functions.labels import to_json_line
from tallyloom.functions.numbers import finite_or_null, round_scaled
from tallyloom.operators.charts import Charts
from tallyloom.operators.profile import STAT_NAMES
from tallyloom.operators.windows import with_group_windows, running_sum
from tallyloom.sinks.files import write_files
from tallyloom.staging import stage

# Approximate number of characters of a document held in memory at a time. Does not affect the output.
PART_CHARACTERS = 1 << 20

# Fragment sort order. Brackets open at position 0 of their nesting level and close at `_LAST_POSITION`.
_SORT_COLUMNS = ["chart_pos", "series_pos", "pos"]
_LAST_POSITION = 2**31 - 1


def head(n_rows: Column, names: Column, stats: Column, records: Column) -> Column:
    """Build the JSON prefix of a document, up to its first chart.

    ``stats`` lists the numeric columns as structs of ``column_name`` and the unrounded statistics.
    ``records`` holds the preview rows as JSON strings.
    """

    def to_map_entry(column_stats: Column) -> Column:
        rounded = (
            finite_or_null(round_scaled(column_stats[field])).alias(name)
            for name, field in STAT_NAMES.items()
        )
        return struct(column_stats["column_name"], struct(*rounded))

    stats_by_column = map_from_entries(transform(stats, to_map_entry))
    format_args = (
        n_rows,
        to_json_line(names),
        to_json_line(stats_by_column),
        array_join(records, ","),
    )
    return format_string(
        '{"rows":%d,"columns":%s,"stats":%s,"preview":[%s],"charts":[', *format_args
    )


def assemble(heads: DataFrame, charts: Charts) -> DataFrame:
    """Return each document's ``text`` by ``table_id`` and ``part_no``. Only very large documents go beyond part 0.

    ``heads`` holds each document's `head` in a column of that name.
    """
    error_json = to_json_line(struct("title", "error"))
    chart_prefix = regexp_replace(
        to_json_line(struct("title", col("kind").alias("type"))), r"\}\z", ',"points":['
    )
    chart_json = _with_comma_separator(
        when(col("error").isNull(), chart_prefix).otherwise(error_json),
        is_first="chart_pos = 1",
    )
    point_json = to_json(
        struct(
            "series",
            "label",
            *(finite_or_null(col(name)).alias(name) for name in ("value", "pct")),
        )
    )
    fragments = (
        _enclosing_fragments(heads, "0, 0", col("head"), f"{_LAST_POSITION}, 0", "']}'")
        .union(
            _enclosing_fragments(
                charts.outcomes,
                "chart_pos, 0",
                chart_json,
                f"chart_pos, {_LAST_POSITION}",
                "nvl2(error, '', ']}')",
            )
        )
        .union(
            charts.points.select(
                "table_id",
                *_SORT_COLUMNS,
                _with_comma_separator(
                    point_json, is_first="series_pos = 1 AND pos = 1"
                ),
            )
        )
    )
    with_lengths = with_group_windows(
        stage(fragments),
        ["table_id"],
        _SORT_COLUMNS,
        length=running_sum(length("text")),
    )
    return with_lengths.groupBy(
        "table_id",
        expr(f"int((length - length(text)) div {PART_CHARACTERS}) AS part_no"),
    ).agg(
        array_join(collect_sorted_structs(*_SORT_COLUMNS, "text")["text"], "").alias(
            "text"
        )
    )


def write_document(parts: DataFrame, file_name: str, folder: str) -> None:
    """Write a single document returned by `assemble` to one file."""
    sorted_parts = parts.repartition(1).sortWithinPartitions("part_no")
    write_files(
        sorted_parts.select(
            lit(file_name).alias("file_name"), col("text").alias("content")
        ),
        folder,
    )


def write_json_lines(parts: DataFrame, key: str, folder: str) -> None:
    """Write documents as JSON Lines, one per line, with ``table_id`` as the first field under the name ``key``."""
    text_with_key = concat(
        format_string(f'{{"{key}":%d,', "table_id"), substr("text", lit(2))
    )
    text_part = struct(
        "part_no",
        when(col("part_no") == 0, text_with_key).otherwise(col("text")).alias("text"),
    )
    newline_part = struct(lit(_LAST_POSITION).alias("part_no"), lit("\n").alias("text"))
    output_parts = when(col("part_no") == 0, array(text_part, newline_part)).otherwise(
        array(text_part)
    )
    repartitioned = parts.select("table_id", inline(output_parts)).repartition(
        "table_id"
    )
    sorted_parts = repartitioned.sortWithinPartitions("table_id", "part_no")
    file_name = format_string("part-%07d.jsonl", spark_partition_id())
    write_files(
        sorted_parts.select(file_name.alias("file_name"), col("text").alias("content")),
        folder,
    )


def _with_comma_separator(item: Column, is_first: str) -> Column:
    return concat(expr(f"if({is_first}, '', ',')"), item)


def _enclosing_fragments(
    df: DataFrame, opening_pos: str, opening: Column, closing_pos: str, closing_sql: str
) -> DataFrame:
    """Emit an opening and a closing fragment per row. Each position is SQL for ``chart_pos, series_pos``."""
    stack_expr = f"stack(2, {opening_pos}, 0L, opening, {closing_pos}, 0L, {closing_sql}) AS ({', '.join(_SORT_COLUMNS)}, text)"
    return df.withColumn("opening", opening).selectExpr("table_id", stack_expr)
