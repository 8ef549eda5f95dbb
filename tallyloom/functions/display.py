"""Render workbook cells with their number format, as a spreadsheet would in the US English locale.

A format has up to four sections: positive, negative, zero and text, or conditional sections.
`masks` formats numbers using the selected section, and `time_masks` formats dates, times and durations.
"""

import re
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rint,
    struct,
    upper,
    when,
)

from tallyloom.functions.columns import let
from tallyloom.functions.masks import (
    LITERAL,
    between,
    apply_number_format,
    parse_number_format,
    extract_literals,
)
from tallyloom.functions.numbers import finite_or_null, format_shortest
from tallyloom.functions.time_masks import (
    DAY,
    SECOND,
    format_time_static,
    has_date_fields,
    has_time_fields,
    format_time,
)

_SECTION = rf"((?:{LITERAL}|[^;])*+)"
_CONDITION = r"\[([<>=]++)([^\]]++)\]"

# Larger day counts would overflow when converted to microseconds.
_MAX_DAYS = 10**8


def formatted(number: Column, format_code: str) -> Column:
    """A column of any numeric type in a number format, such as ``000-0000``, ``#,##0;(#,##0)`` or ``##0.0E+0``.

    The number's shortest decimal form is what gets rounded. Null, NaN and the infinities give null.
    """
    sections = _split_sections(lit(format_code))
    value = finite_or_null(number.cast("double"))
    layouts = array(
        *(
            parse_number_format(get(sections, i))
            for i in range(format_code.count(";") + 1)
        )
    )

    def render(choice: Column) -> Column:
        layout = element_at(
            layouts, array_position(sections, choice["section"]).cast("int")
        )
        return _apply_sign(choice, apply_number_format(format_shortest(number), layout))

    return when(value.isNotNull(), let(_select_section(value, sections), render))


def format_datetime(timestamp: Column, format_code: str) -> Column:
    """Format dates or timestamps with the first section of a code such as ``d mmm yyyy`` or ``h:mm:ss.000 AM/PM``.

    Nulls and dates outside the years 1 to 9999 return null.
    """
    day_zero = lit("1970-01-01").cast("date")
    elapsed = timestamp.cast("timestamp_ntz") - day_zero.cast("timestamp_ntz")
    return format_time_static(
        _interval_to_micros(elapsed), re.match(_SECTION, format_code)[0], day_zero
    )


def format_duration(duration: Column, format_code: str) -> Column:
    """Format day-time intervals with a format code such as ``[h]:mm`` or ``mm:ss.0;(mm:ss.0);"on time"``.

    As in a spreadsheet, condition thresholds are measured in days. Null input returns null.
    """

    def render(micros: Column) -> Column:
        days = micros / DAY
        return let(
            _select_section(days, _split_sections(lit(format_code))),
            partial(_format_time_value, micros, _epoch_date(days, lit(False))),
        )

    return let(_interval_to_micros(duration), render)


def format_cell(cell: Column, cell_type: Column, format_code: Column) -> Column:
    """Return a cell's display text. ``format_code`` is its number format or, for an error cell, the error text.

    Dates are serial day numbers with a ``cell_type`` of ``number``, or ``number_1904`` in the 1904 date system.
    A number that cannot be formatted, such as one outside the double or date range, is returned as stored.
    """
    return (
        when(
            cell_type.startswith("number"),
            coalesce(
                _format_number_cell(cell, format_code, cell_type == "number_1904"), cell
            ),
        )
        .when(cell_type == "boolean", upper(cell))
        .when(cell_type == "error", format_code)
        .when(
            format_code.contains(";"),
            coalesce(
                _format_string_cell(cell, get(_split_sections(format_code), 3)), cell
            ),
        )
        .otherwise(cell)
    )


def _split_sections(format_code: Column) -> Column:
    return regexp_extract_all(concat(format_code, lit(";")), lit(f"{_SECTION};"), 1)


def _format_string_cell(text: Column, section: Column) -> Column:
    return between(extract_literals("@", section), text)


def _format_number_cell(cell: Column, format_code: Column, is_1904: Column) -> Column:
    value = finite_or_null(cell.try_cast("double"))
    micros = when(F.abs(value) < _MAX_DAYS, rint(value * DAY).cast("long"))

    def render(choice: Column) -> Column:
        number_text = _apply_sign(
            choice, apply_number_format(cell, parse_number_format(choice["section"]))
        )
        time_text = _format_time_value(micros, _epoch_date(value, is_1904), choice)
        return when(has_time_fields(choice["section"]), time_text).otherwise(
            number_text
        )

    return when(
        value.isNotNull(),
        let(let(_split_sections(format_code), partial(_select_section, value)), render),
    )


def _format_time_value(micros: Column, day_zero: Column, choice: Column) -> Column:
    """Format a date or time. Negative times get a minus sign, while negative dates fall before ``day_zero``."""
    is_before_epoch = choice["has_minus"] & has_date_fields(choice["section"])
    text = format_time(
        when(is_before_epoch, micros).otherwise(F.abs(micros)),
        choice["section"],
        day_zero,
    )
    return concat(when(choice["has_minus"] & ~is_before_epoch, "-").otherwise(""), text)


def _epoch_date(days: Column, is_1904: Column) -> Column:
    """Return the epoch for ``days``, adjusting for the nonexistent 29 February 1900 in the 1900 date system."""
    epoch_1900 = when((days >= 0) & (days < 60), "1899-12-31").otherwise("1899-12-30")
    return when(is_1904, "1904-01-01").otherwise(epoch_1900).cast("date")


def _interval_to_micros(duration: Column) -> Column:
    return (duration.cast("interval second").cast("decimal(19,6)") * SECOND).cast(
        "long"
    )


def _apply_sign(choice: Column, text: Column) -> Column:
    return concat(when(choice["has_minus"], "-").otherwise(""), text)


def _select_section(value: Column, sections: Column) -> Column:
    """Return a struct of the format ``section`` for a number and ``has_minus``, whether to prepend a minus sign."""

    def matches_condition(section: Column) -> Column:
        operator, threshold = (
            regexp_extract(section, _CONDITION, group) for group in (1, 2)
        )
        difference = value - nullif(threshold, lit("")).try_cast("double")
        return operator.contains(
            when(difference < 0, "<")
            .when(difference > 0, ">")
            .when(difference == 0, "=")
        )

    def build_choice(section: Column, shows_sign: Column) -> Column:
        return struct(
            section.alias("section"), ((value < 0) & ~shows_sign).alias("has_minus")
        )

    unconditional = F.filter(sections, lambda section: ~section.rlike(_CONDITION))
    first_match = get(concat(F.filter(sections, matches_condition), unconditional), 0)
    sign_candidate = get(sections, when(value < 0, 1).when(value == 0, 2))
    sign_section = when(~sign_candidate.contains("@"), sign_candidate)
    return when(
        sections[0].rlike(_CONDITION),
        build_choice(first_match, first_match.contains("[<0]")),
    ).otherwise(
        build_choice(coalesce(sign_section, sections[0]), sign_section.isNotNull())
    )
