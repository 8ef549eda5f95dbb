"""Text formatting for cells, run timestamps and JSON records."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
    zip_with,
)

from tallyloom.functions.cells import filled
from tallyloom.functions.numbers import figure_text
from tallyloom.specs import DEFAULT_REPORT_NAME

BLANK_LABEL = "(blank)"
HEADING_WIDTH = 14

# Reader and writer options that preserve microsecond precision in JSON and CSV.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def preview_text(value: Column) -> Column:
    """Format a value for a preview, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def key_text(value: Column) -> Column:
    """Format a value as a chart key, replacing null and empty strings with ``(blank)``."""
    return coalesce(filled(value.cast("string")), lit(BLANK_LABEL))


def truncate_heading(value: Column) -> Column:
    """Truncate a value to fit a narrow table heading."""
    return substring(preview_text(value), 1, HEADING_WIDTH)


def sequence_label(cell: Column, pos: Column) -> Column:
    """Label a point on a line chart without a time axis, using its cell or, if blank, ``#`` and its position."""
    return coalesce(filled(cell), concat(lit("#"), pos.cast("string")))


def format_summary_line(
    total: Column, mean: Column, maximum: Column, n_unique: Column
) -> Column:
    """Format a column's line in the Summary sheet: its distinct count if available, else its sum, mean and max."""
    stats = transform(array(total, mean, maximum), figure_text)
    labelled_stats = zip_with(
        lit(["sum=", "avg=", "max="]), stats, lambda label, stat: concat(label, stat)
    )
    return coalesce(
        concat(n_unique.cast("string"), lit(" unique values")),
        array_join(labelled_stats, " | "),
    )


def deduplicate_headers(headers: Column) -> Column:
    """Make headers unique and non-empty, using names like ``Unnamed: 3`` if blank and ``Revenue.1`` if repeated."""

    def fill_blank(header: Column, i: Column) -> Column:
        return coalesce(filled(header), concat(lit("Unnamed: "), i.cast("string")))

    def append_unique(seen: Column, name: Column) -> Column:
        candidates = transform(seen, lambda _, i: concat_ws(".", name, i + 1))
        first_unused = array_except(candidates, seen)[0]
        return array_append(
            seen, when(array_contains(seen, name), first_unused).otherwise(name)
        )

    return aggregate(
        transform(headers, fill_blank), array().cast("array<string>"), append_unique
    )


def format_timestamp_minutes(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``. Unlike ``date_format``, a cast avoids conversion via the session time zone."""
    return substring_index(timestamp.cast("string"), ":", 2)


def format_date(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("string")


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def report_title(report_name: Column) -> Column:
    return coalesce(report_name, lit(DEFAULT_REPORT_NAME))


def output_name(report_name: Column, run_time: Column) -> Column:
    """Build the output name for a report run from its title and run time."""
    return concat(
        replace(report_title(report_name), lit(" "), lit("_")),
        lit("_"),
        format_file_timestamp(run_time),
    )


def sanitize_file_stem(name: Column) -> Column:
    """Sanitize and truncate a name for use in a file name. The result is not guaranteed to be unique."""
    return substring(regexp_replace(name, r"[^\w-]", "_"), 1, 100)


def resolve_output_name(report_name: str, run_time: datetime) -> str:
    """Compute `output_name` for a single run as a Python string."""
    return "_".join([*report_name.split(" "), f"{run_time:%Y%m%d_%H%M%S}"])


def to_json_line(value: Column) -> Column:
    """Serialize a struct, map or array as one line of JSON, preserving null fields and microseconds."""
    return to_json(value, {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS})
